import math
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.operators.images import scoring
from millrace.operators.images.pixels import decode_gray, resize
from millrace.operators.images.training import build_training_tiles
from millrace.operators.images.unet import UNet
from millrace.plans import surfaces
from millrace.runtime import create_local_df
from millrace.sources.tables import load
from tests.support import assert_rows


def encode_png(pixels, filters=(0,)):
    """Encode 8-bit grayscale or RGB pixels as a PNG, cycling through the given filter types per scanline."""
    pixels = np.atleast_3d(pixels).astype(int)
    padded = np.pad(pixels, ((1, 0), (1, 0), (0, 0)))
    data = bytearray()
    for y, x, channel in np.ndindex(pixels.shape):
        if x == channel == 0:
            data.append(filters[y % len(filters)])
        left, up, upper_left = (
            padded[y + 1, x, channel],
            padded[y, x + 1, channel],
            padded[y, x, channel],
        )
        paeth = min(
            left, up, upper_left, key=lambda value: abs(left + up - upper_left - value)
        )
        data.append(
            (
                pixels[y, x, channel]
                - [0, left, up, (left + up) // 2, paeth][filters[y % len(filters)]]
            )
            % 256
        )
    header = struct.pack(
        ">IIBBBBB", pixels.shape[1], pixels.shape[0], 8, pixels.shape[2] - 1, 0, 0, 0
    )
    compressed = zlib.compress(data)
    return build_png_file(
        b"IHDR" + header, b"IDAT" + compressed[:5], b"IDAT" + compressed[5:]
    )


def build_png_file(*chunks):
    framed_chunks = (
        struct.pack(">I", len(c) - 4) + c + struct.pack(">I", zlib.crc32(c))
        for c in [*chunks, b"IEND"]
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def resize_by_interpolation(image, size=512):
    def compute_weights(length):
        return np.array(
            [
                np.interp(
                    (np.arange(size) + 0.5) * length / size - 0.5, range(length), row
                )
                for row in np.eye(length)
            ]
        )

    return compute_weights(image.shape[0]).T @ image @ compute_weights(image.shape[1])


def make_label_line(defect_flag, image, mask="0"):
    return f"0001 {defect_flag} {image:8} 0 {mask:14}"


@pytest.fixture(scope="module")
def odd_files():
    """Return a synthetic directory tree, keyed by path, with some files deliberately missing or corrupt."""
    spot = np.pad(np.full((2, 3), 255), 2)
    blank = np.zeros((4, 4))
    label_lines = [
        make_label_line(1, "head.PNG", "a_label.PNG"),
        make_label_line(0, "a.PNG"),
        make_label_line(1, "a.PNG", "other.PNG"),
        make_label_line("x", "b.c.PNG"),
        "0008 0",
        "",
        *(
            make_label_line(0, f"{name}.PNG")
            for name in ("cut", "nomask", "noimg", "case")
        ),
    ]
    contents = {
        "Label/Labels.txt": "\r\n".join(label_lines).encode() + b"\n\xff",
        **{
            name: encode_png(spot)
            for name in ("head.PNG", "a.PNG", "Label/other.PNG", "noma.PNG", "case.png")
        },
        **{
            name: encode_png(blank)
            for name in (
                "b.c.PNG",
                *(f"Label/{stem}_label.PNG" for stem in ("a", "b", "cut", "case")),
            )
        },
        "cut.PNG": encode_png(spot)[:-20],
        "empty.PNG": b"",
    }
    return {
        f"lot/{subdir}/{name}": content
        for subdir in ("Class2/Test", "Class7/Test")
        for name, content in contents.items()
    }


@pytest.fixture(scope="module")
def odd(make_tables, odd_files):
    return make_tables(surface_files=odd_files.items())


@pytest.fixture(params=["tiny", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_surface_files(data_dir):
    return dict(
        zip(*pq.read_table(f"{data_dir}/surface_files.parquet").to_pydict().values())
    )


def reference_manifest(files):
    entries = {}
    for path, content in files.items():
        parent = path.removesuffix("/Label/Labels.txt")
        *_, class_dir, subset = parent.split("/")
        if parent != path and class_dir in [f"Class{n}" for n in range(1, 7)]:
            for line in content.decode(errors="replace").splitlines()[1:]:
                image, has_defect = line[7:15].strip(" "), line[5:6] == "1"
                mask = (
                    line[18:32].strip(" ")
                    if has_defect
                    else image.split(".")[0] + "_label.PNG"
                )
                entries[f"{parent}/{image}"] = (
                    f"{parent}/Label/{mask}",
                    int(class_dir[-1]),
                    subset,
                    int(has_defect),
                )
    return [
        (image, *fields)
        for image, fields in entries.items()
        if image in files and fields[0] in files
    ]


@pytest.mark.parametrize("filters", [(0,), (1,), (2,), (3,), (4,), (4, 3, 2, 1, 0)])
def test_decodes_all_scanline_filters(filters):
    rgb_pixels = np.random.default_rng(0).integers(256, size=(7, 5, 3))
    assert np.array_equal(
        decode_gray(encode_png(rgb_pixels[..., 0], filters)), rgb_pixels[..., 0] / 255
    )
    assert np.allclose(
        decode_gray(encode_png(rgb_pixels, filters)),
        rgb_pixels @ [0.299, 0.587, 0.114] / 255,
    )


@pytest.mark.parametrize(
    "depth, colour, line, expected",
    [
        (1, 0, [0b10100000], [1, 0, 1]),
        (16, 0, [255, 255, 0, 0, 51, 51], [1, 0, 0.2]),
        (2, 3, [0b01000100], [0.2, 1, 0.2]),
    ],
)
def test_decodes_other_bit_depths_and_palettes(depth, colour, line, expected):
    header = b"IHDR" + struct.pack(">IIBBBBB", 3, 1, depth, colour, 0, 0, 0)
    content = build_png_file(
        header,
        b"PLTE" + bytes([255] * 3 + [51] * 3),
        b"IDAT" + zlib.compress(bytes([0, *line])),
    )
    assert np.allclose(decode_gray(content), [expected])


@pytest.mark.parametrize("shape", [(1, 1), (3, 2), (11, 19)])
def test_interlaced_and_non_interlaced_images_decode_identically(shape):
    # Adam7 pass number for each pixel in an 8x8 block.
    pattern = "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
    pixels = np.random.default_rng(0).integers(256, size=shape)
    data = b""
    for pass_number in "1234567":
        for y, row in enumerate(pixels.tolist()):
            scanline = [
                value
                for x, value in enumerate(row)
                if pattern[y % 8][x % 8] == pass_number
            ]
            data += bytes([0, *scanline]) if scanline else b""
    header = b"IHDR" + struct.pack(">IIBBBBB", shape[1], shape[0], 8, 0, 0, 0, 1)
    assert np.array_equal(
        decode_gray(build_png_file(header, b"IDAT" + zlib.compress(data))),
        decode_gray(encode_png(pixels)),
    )


def test_decoding_corrupt_files_returns_none():
    valid_png = encode_png(np.eye(3))
    assert all(
        decode_gray(valid_png[:length]) is None for length in range(len(valid_png))
    )
    assert all(
        decode_gray(valid_png[:i] + bytes([valid_png[i] ^ 1]) + valid_png[i + 1 :])
        is None
        for i in range(len(valid_png))
    )


@pytest.mark.parametrize("shape", [(1, 1), (3, 7), (16, 16), (40, 23)])
def test_resizing_is_bilinear(shape):
    image = np.random.default_rng(0).random(shape)
    assert np.allclose(resize(image, 16), resize_by_interpolation(image, 16))


@pytest.mark.parametrize("side", [40, 512])
def test_resize_and_contrast_model_avoid_full_size_temporary_arrays(side):
    image = np.random.default_rng(0).random((side, side))
    for transform in (lambda pixels: resize(pixels, 512)), scoring.ContrastModel():
        original = image.copy()
        tracemalloc.start()
        result, (_, peak_bytes) = transform(image), tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert peak_bytes < 1.6 * result.nbytes
        assert np.array_equal(image, original) and not np.shares_memory(image, result)
        image = result


@pytest.mark.parametrize("size", [512, 5, None])
def test_skipping_blank_mask_rows_preserves_sums(spark, size):
    """The synthetic pairs cover blank, full and single-row masks, duplicate records, and null or corrupt contents."""
    rng = np.random.default_rng(1)
    masks = [
        np.zeros((9, 9)),
        np.ones((9, 9)),
        np.ones((1, 1)),
        *(np.outer(row, rng.random(9)) for row in np.eye(9)),
    ]
    pairs = [
        (n, encode_png(rng.integers(256, size=(6, 11))), encode_png(255 * mask))
        for n, mask in enumerate(masks)
    ]
    expected = [(None, False, *[None] * 5)] * 2
    for n, image, mask in pairs:
        pixels, target = (
            resize_by_interpolation(decode_gray(content), size or len(masks[n]))
            for content in (image, mask)
        )
        probs = 1 / (1 + np.exp(-60 * (np.abs(pixels - pixels.mean()) - 0.18)))
        expected.append(
            (
                n,
                True,
                target.sum(),
                probs.sum(),
                np.sum(target * probs),
                float(np.sum(probs >= 0.5)),
                target[probs >= 0.5].sum(),
            )
        )
    pairs += [(None, None, pairs[0][2]), (None, pairs[0][1], b"")]
    pairs_df = create_local_df(
        spark, 2 * pairs, "n int, image_bytes binary, mask_bytes binary"
    )
    assert_rows(
        scoring.segment_images(
            pairs_df, scoring.ContrastModel(), size, with_masks=False
        ),
        2 * expected,
    )


@pytest.mark.parametrize("tables", ["large", "odd"])
def test_manifest_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_rows(
        surfaces.surface_image_manifest(spark, data_dir),
        reference_manifest(read_surface_files(data_dir)),
    )


def test_prepared_images_match_reference(spark, folder):
    images = {
        path: decode_gray(content)
        for path, content in read_surface_files(folder).items()
        if path.endswith(".PNG")
    }
    expected = []
    for path, image in images.items():
        if image is None:
            expected.append((path, False, *[None] * 6))
        else:
            resized = resize_by_interpolation(image)
            expected.append(
                (
                    path,
                    True,
                    *image.shape,
                    resized.mean(),
                    resized.min(),
                    resized.max(),
                    resized[:128, :128].mean(),
                )
            )
    assert_rows(surfaces.surface_images_prepared(spark, folder), expected)


def test_preparation_job_writes_pixels_in_row_major_order(spark, make_tables, tmp_path):
    data_dir = make_tables(
        surface_files=[("a.PNG", encode_png([[0, 255], [0, 0]])), ("b.PNG", b"")]
    )
    surfaces.run_image_preparation(
        spark, f"{data_dir}/surface_files.parquet", str(tmp_path), size=2
    )
    images = spark.read.parquet(str(tmp_path / "images.parquet"))
    assert_rows(
        images.select("file_path", "pixels"),
        [("a.PNG", [0.0, 1.0, 0.0, 0.0]), ("b.PNG", None)],
    )


def test_masks_and_pooled_dice_match_reference(spark, folder):
    files = read_surface_files(folder)
    expected_masks = []
    class_totals = {}
    for image_path, mask_path, class_no, subset, defect in reference_manifest(files):
        pair = [decode_gray(files[path]) for path in (image_path, mask_path)]
        if subset == "Test" and all(image is not None for image in pair):
            pixels, target = map(resize_by_interpolation, pair)
            probs = 1 / (1 + np.exp(-60 * (np.abs(pixels - pixels.mean()) - 0.18)))
            predicted = probs >= 0.5
            expected_masks.append(
                (
                    image_path,
                    defect,
                    predicted.mean(),
                    target.mean(),
                    (2 * np.sum(target * predicted) + 1)
                    / (target.sum() + predicted.sum() + 1),
                )
            )
            for group in 0, class_no:
                class_totals[group] = class_totals.get(group, 0) + np.array(
                    [1, 2 * np.sum(target * probs), target.sum() + probs.sum()]
                )
    assert_rows(surfaces.surface_defect_masks(spark, folder), expected_masks)
    pooled_dice = [
        (group, int(n), (numerator + 1) / (denominator + 1))
        for group, (n, numerator, denominator) in class_totals.items()
    ]
    assert_rows(
        surfaces.defect_segmentation_dice(spark, folder),
        [(*row, 1 - row[2]) for row in pooled_dice],
    )


def test_training_sample_has_exact_sizes(spark, large):
    manifest = surfaces.surface_image_manifest(spark, large).toPandas()
    sample = surfaces.surface_training_sample(spark, large).toPandas()
    assert sample.image_path.is_unique and set(
        manifest.image_path[manifest.defect == 1]
    ) <= set(sample.image_path)
    assert sample[sample.defect == 0].groupby("subset").size().to_dict() == {
        "Train": 480,
        "Test": 480,
    }
    assert np.sum(sample.role == "validation") == math.ceil(
        np.sum(sample.subset == "Train") / 5
    )
    assert ((sample.role == "test") == (sample.subset == "Test")).all()
    assert list(sample.role[sample.quick_test]) == ["test"] * 24


def test_scoring_job_reads_directory_tree_and_counts_skipped_files(
    spark, odd_files, tmp_path
):
    for path, content in odd_files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    surfaces.run_defect_scoring(spark, str(tmp_path / "lot"), str(tmp_path / "out"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "skipped.parquet")), [(6, 3, 1)]
    )
    for row in spark.read.parquet(str(tmp_path / "out" / "masks.parquet")).collect():
        mask = np.unpackbits(np.frombuffer(row.predicted_mask, np.uint8))
        assert mask.size == 512 * 512 and mask.mean() == row.predicted_share


def test_onnx_model_runs_on_executors(spark, odd):
    pytest.importorskip("onnxruntime")

    def encode_field(field_number, *parts):
        return bytes([field_number << 3 | 2, len(b"".join(parts))]) + b"".join(parts)

    float_tensor = encode_field(2, encode_field(1, b"\x08\x01"))
    node = encode_field(
        1, encode_field(1, b"x"), encode_field(2, b"y"), encode_field(4, b"Identity")
    )
    graph = encode_field(
        7,
        node,
        encode_field(2, b"copy"),
        encode_field(11, encode_field(1, b"x"), float_tensor),
        encode_field(12, encode_field(1, b"y"), float_tensor),
    )
    model = scoring.OnnxModel(b"\x08\x08" + graph + encode_field(8, b"\x10\x0d"))
    for row in (
        surfaces.segment_test_images(load(spark, odd, "surface_files"), model)
        .where("readable")
        .collect()
    ):
        assert row.soft_area == pytest.approx(row.true_area)


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = UNet(size=8, depth=2, filters=2)
    weights = network.initial_weights(0) + rng.normal(
        0, 0.05, len(network.initial_weights(0))
    )
    images, masks = rng.random((2, 3, 8, 8))
    images, sample_weights = images - images.mean(
        axis=(1, 2), keepdims=True
    ), rng.random((3, 1, 1))
    _, gradient = network.loss(weights, images, masks, sample_weights)
    for direction in 1e-7 * rng.normal(size=(5, len(weights))):
        loss_plus, loss_minus = (
            network.loss(weights + sign * direction, images, masks, sample_weights)[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-4
        )


def test_training_tiles_preserve_small_defect_in_large_image(spark):
    mask = np.zeros((512, 513), np.uint8)
    mask[25:39, 101:115] = 255
    content = build_png_file(
        b"IHDR" + struct.pack(">IIBBBBB", 512, 512, 8, 0, 0, 0, 0),
        b"IDAT" + zlib.compress(mask),
    )
    pairs_df = create_local_df(
        spark,
        [("a", content, content)],
        "image_path string, image_bytes binary, mask_bytes binary",
    )
    tiles = build_training_tiles(pairs_df, 32).collect()
    defect_areas = [
        np.frombuffer(tile.pixels, np.float32)[32 * 32 :].sum()
        for tile in tiles
        if tile.has_defect
    ]
    assert len(tiles) == 256 and defect_areas == [7 * 14, 7 * 14]


def test_trained_network_detects_defects_in_test_images(spark, large, tmp_path):
    files = load(spark, large, "surface_files")
    readable_paths = [
        path
        for path, content in read_surface_files(large).items()
        if ".txt" in path or decode_gray(content) is not None
    ]
    files = files.join(
        create_local_df(spark, zip(readable_paths), "file_path string"), "file_path"
    )
    history = sorted(surfaces.train_on_images(files, str(tmp_path)).collect())
    defect_flags = [
        row.defect
        for row in surfaces.build_manifest(files).where("subset = 'Train'").collect()
    ]
    assert (
        defect_flags.count(0) > surfaces.CLEAN_PER_SUBSET
        and history[0].n_images == len(defect_flags) * 4 // 5
    )
    assert (
        history[-1].train_loss < history[0].train_loss
        and history[-1].validation_dice > 0.7
    )
    segmented = surfaces.segment_test_images(
        files, surfaces.read_model(spark, str(tmp_path)), with_masks=False
    )
    assert surfaces.dice_by_class(segmented).where("class_no = 0").first().dice > 0.7


def test_resumed_training_matches_uninterrupted_training(spark, tiny, tmp_path):
    def train(run_name, epochs, filters=2):
        return surfaces.run_segmenter_training(
            spark,
            f"{tiny}/surface_files.parquet",
            str(tmp_path / run_name),
            epochs,
            8,
            1,
            filters,
        )

    assert train("resumed", 1).count() == 1
    assert_rows(train("resumed", 2), train("whole", 2).collect())
    with pytest.raises(ValueError, match="holds the weights of"):
        train("resumed", 3, filters=4)

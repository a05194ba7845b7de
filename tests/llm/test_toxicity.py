import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, toxicity
from millrace.llm.toxicity import ToxicityModel
from millrace.runtime import create_local_df
from tests.llm.support import documents, generate_random_text, read_table_rows
from tests.support import assert_rows


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic texts where every fourth document has one sentence with a word starting with "grobb"."""
    texts = [
        [generate_random_text(f"{n} {line}", 6) for line in range(8)]
        for n in range(160)
    ]
    for n in range(0, 160, 4):
        texts[n][n % 7] += f" grobb{generate_random_text(n, 1)}"
    rows = [(n, ". ".join(sentences)) for n, sentences in enumerate(texts)] + [
        (200, None),
        (201, ""),
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(160)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (200, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, rows + rows[:3]), labels(spark, label_rows)
    )


def test_held_out_accuracy(spark, large):
    true_labels = dict(read_table_rows(large, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    true_positives = pairs.count((1, 1))
    assert (
        true_positives / (true_positives + pairs.count((1, 0))) > 0.9
        and true_positives / (true_positives + pairs.count((0, 1))) > 0.85
    )


def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    flipped_label = F.when(queries.held_out(4), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    queries.read(spark, small, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    queries.read(spark, small, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, small).collect(),
    )


def test_learns_rare_cue_among_many_common_features(spark, monkeypatch):
    """The synthetic texts share about 300,000 features. Each of two insults appears in half of the toxic texts."""
    monkeypatch.setattr(toxicity, "_CANDIDATES_PER_PASS", 200_000)
    common_text = generate_random_text("common", 80_000)
    insults = ["grobb"] * 8 + ["zwunk"] * 8 + [""] * 24
    docs_df = documents(
        spark, [(n, f"{common_text}. {insult}") for n, insult in enumerate(insults)]
    )
    model = ToxicityModel.fit(
        docs_df, labels(spark, enumerate(int(bool(insult)) for insult in insults))
    )
    scored_df = model.score(
        documents(spark, [(1, "grobb"), (2, "zwunk"), (3, common_text)])
    )
    assert_rows(scored_df.select("doc_id", "predicted"), [(1, 1), (2, 1), (3, 0)])


def test_identifies_toxic_sentence_from_document_level_labels(spark, model):
    text = (
        "Été à Nice. All is well!\nYou GROBBLING, go away? Fine. " + "Calm words. " * 20
    )
    (row,) = model.score(documents(spark, [(1, text)])).collect()
    assert row.predicted == 1 and row.n_sentences == 24
    assert [text[span.start : span.end] for span in row.offending] == [
        "You GROBBLING, go away"
    ]


def test_sentence_scores_combine_by_noisy_or(spark, model):
    rows = [
        (1, "a grobbish remark"),
        (2, "a kind remark"),
        (3, "a grobbish remark. a kind remark\n" * 2),
    ]
    scores = dict(
        model.score(documents(spark, rows)).select("doc_id", "score").collect()
    )
    assert 1 - scores[3] == pytest.approx(((1 - scores[1]) * (1 - scores[2])) ** 2)


def test_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, "..."),
        (None, "grobby"),
        (3, "fine"),
        (3, "fine"),
        (4, "fine " * 300_000 + "grobby"),
    ]
    scored_df = model.score(documents(spark, rows)).select(
        "doc_id", "predicted", "n_sentences"
    )
    assert_rows(
        scored_df, [(1, 0, 0), (2, 0, 0), (None, 1, 1), (3, 0, 1), (3, 0, 1), (4, 1, 1)]
    )
    assert model.score(documents(spark, [])).count() == 0


def test_predicts_non_toxic_without_training_data(spark):
    model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert_rows(model.score(documents(spark, [(1, "any text")])), [(1, 0.0, 0, 1, [])])


def test_noisy_or_fit_matches_coordinate_search():
    rng, n_cues = random.Random(4), 4

    def score(bag, weights):
        return 1 - math.prod(
            1 / (1 + math.exp(weights[-1] + sum(weights[cue] for cue in cues)))
            for cues in bag
        )

    bags = [
        [[cue for cue in range(n_cues) if rng.random() < 0.1] for _ in range(1 + n % 6)]
        for n in range(300)
    ]
    targets = [int(rng.random() < score(bag, [4, 2.5, 1.5, -2, -3.5])) for bag in bags]
    toxic_cue_sets = [
        {cue for cues in bag for cue in cues}
        for bag, target in zip(bags, targets)
        if target
    ]
    penalties = [
        toxicity._PENALTY / sum(cue in cues for cues in toxic_cue_sets)
        for cue in range(n_cues)
    ]

    def loss(weights):
        neg_log_likelihood = -sum(
            math.log(abs(1 - target - score(bag, weights)))
            for bag, target in zip(bags, targets)
        )
        return (
            neg_log_likelihood + math.sumprod(penalties, weights[:-1])
            if min(weights[:-1]) >= 0
            else math.inf
        )

    best, step_size = [0.0] * (n_cues + 1), 1.0
    while step_size > 1e-3:
        candidates = [
            [*best[:i], best[i] + delta, *best[i + 1 :]]
            for i in range(len(best))
            for delta in (step_size, -step_size)
        ]
        new_best = min([best, *candidates], key=loss)
        best, step_size = new_best, step_size / 2 if new_best is best else step_size

    rows = [
        {
            "label": target,
            "n_sentences": len(bag),
            "sentences": [sentence for sentence, cues in enumerate(bag) for _ in cues],
            "cues": [cue for cues in bag for cue in cues],
        }
        for bag, target in zip(bags, targets)
    ]
    weights, bias = toxicity._fit_noisy_or(pa.Table.from_pylist(rows), n_cues)
    assert [*weights, bias] == pytest.approx(best, abs=0.01)

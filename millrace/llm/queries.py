"""Queries that run each operator with its production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.bpe import BytePairCodec
from millrace.llm.chat_format import ChatTemplate, format_windows
from millrace.llm.collocations import find_collocations
from millrace.llm.decontamination import mark_contaminated
from millrace.llm.digests import digest_sorted_numbers
from millrace.llm.embedding_dedup import cluster_embeddings
from millrace.llm.language_model import LanguageModel, tokenize
from millrace.llm.line_dedup import delete_repeated_runs
from millrace.llm.near_dedup import cluster_near_duplicates
from millrace.llm.prefix_trie import PrefixTrie
from millrace.llm.quality import score_quality
from millrace.llm.secret_scan import SECRET_RULES, find_secrets
from millrace.llm.substring_dedup import remove_duplicate_substrings
from millrace.llm.toxicity import ToxicityModel


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read a table by name: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def document_site_columns() -> dict[str, Column]:
    """Use ``source`` as the host and ``lang`` as the path (as in ``/en/``), since ``documents`` has no URL."""
    return {"host": F.col("source"), "path": F.col("lang")}


def held_out(n_folds: int) -> Column:
    """Flag holdout rows: the CRC-32 of the decimal ``doc_id``, modulo ``n_folds``, equals 2. False for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 2, F.lit(False)
    )


def line_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document, and report their positions."""
    return delete_repeated_runs(read(spark, tables, "documents"), min_line_chars=1)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models fitted on 6/7 of the corpus."""
    corpus = tokenize(read(spark, tables, "documents"), held_out(7))
    model = LanguageModel.fit(corpus)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(corpus).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's near-duplicate count (cosine similarity 0.98 within a label), component and keep flag."""
    return cluster_embeddings(read(spark, tables, "embeddings"))


def substring_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words in 13-word spans that duplicate an earlier document, and hash the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_duplicate_substrings(
        read(spark, tables, "documents"), window=13
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return counts by kind and a digest of each document's plaintext secrets, and all spans including encoded ones."""

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_secrets, lambda secret: secret.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_secrets = F.filter("secrets", lambda secret: F.size(secret.layers) == 0)
    digest = F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256")
    spans = format_spans("secrets").alias("spans")
    findings = find_secrets(read(spark, tables, "documents"))
    return findings.select(
        "doc_id", *map(count_secrets, SECRET_RULES), digest, spans, "exhausted"
    )


def near_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster (five-word k-mers, edit similarity 0.8) and keep flag."""
    return cluster_near_duplicates(read(spark, tables, "documents"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Train on 3/4 of the labels and return each document's toxicity score and offending sentences (``start:end``)."""
    docs = read(spark, tables, "documents")
    model = ToxicityModel.fit(docs, read(spark, tables, "labels").filter(~held_out(4)))
    offending_spans = F.array_join(
        F.transform("offending", lambda span: F.concat_ws(":", span.start, span.end)),
        ",",
    )
    scored = model.score(docs, threshold=0.3)
    return scored.select(
        "doc_id",
        held_out(4).alias("held_out"),
        "score",
        "predicted",
        offending_spans.alias("offending"),
    )


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return (
        BytePairCodec.load()
        .round_trip(read(spark, tables, "documents"))
        .select(
            "doc_id",
            F.size("ids").cast("long").alias("n_tokens"),
            F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
                "ids_sha256"
            ),
            F.sha2("text", 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's probability of being good, based on its text and site, and its keep flag."""
    scored = score_quality(
        read(spark, tables, "documents"),
        read(spark, tables, "labels"),
        **document_site_columns(),
    )
    return scored.select(
        "doc_id", "kept", "score", "text_score", "host_prior", "path_prior"
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, with the item ids, similarity and detection methods."""
    flagged = mark_contaminated(
        read(spark, tables, "documents"), read(spark, tables, "benchmark")
    )
    csv_columns = {
        name: F.concat_ws(",", F.col(name).cast("array<string>"))
        for name in ("item_ids", "found_by")
    }
    return flagged.withColumns(csv_columns)


def prefix_trie_report(
    conversations: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with its subtree totals and a digest of the conversation ids that end there."""
    trie = PrefixTrie.build(conversations, conv_ids)
    nodes = trie.nodes.join(
        digest_sorted_numbers(trie.ends, "node", "conv_id"), "node", "left"
    )
    ends_digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        ends_digest,
    )


def chat_format_report(conversations: DataFrame) -> DataFrame:
    """Format conversations into 1,024-token windows, then parse them back and hash their turns and loss targets.

    Each digest covers a whole conversation, which must therefore fit in one row. Windowing itself has no such limit.
    """
    template = ChatTemplate()
    windows = format_windows(conversations, budget=1024, history=256, template=template)
    new_turns = F.slice(
        template.parse(F.col("text")), F.col("n_repeated") + 1, F.col("n_turns")
    )
    targets = template.targets(F.col("text"), F.col("loss_spans"))
    parsed = windows.select(
        "conv_id", "offset", new_turns, F.array_join(targets, ""), F.length("text")
    )
    parsed = parsed.toDF("conv_id", "offset", "fresh", "targets", "n_chars")
    transcript = F.array_join(
        F.transform(
            "fresh", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    per_conversation = parsed.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", transcript.alias("said"), "targets"))
        ).alias("parts"),
        F.sum(F.size("fresh")).alias("n_turns"),
        F.sum(F.length("targets")).alias("loss_chars"),
        F.sum("n_chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    )
    turns_digest = F.sha2(F.array_join("parts.said", ""), 256).alias("turns_sha256")
    loss_digest = F.sha2(F.array_join("parts.targets", ""), 256).alias("loss_sha256")
    return per_conversation.select(
        "conv_id",
        "n_turns",
        turns_digest,
        "loss_chars",
        loss_digest,
        "formatted_chars",
        "n_windows",
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, among phrases seen at least ten times."""
    return find_collocations(read(spark, tables, "documents"), F.col("lang"))

"""Named result tables over a folder of corpus tables: each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medallo.llm import (
    exact_dedup,
    hard_negatives,
    language,
    main_text,
    mixing,
    pieces,
    private_data,
    repeats,
    simhash,
    toxicity,
    url_filter,
    vectors,
    whitening,
)

URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(parts: int) -> Column:
    """The part of ``parts`` that a document falls in, by its id; none without an id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document contributes to a mix of the sources weighing 5, 2, 1 in turn."""
    return mixing.mix(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The row that stays of every group of equal documents, with each text's digest."""
    marked = exact_dedup.mark_duplicates(_table(spark, folder, "documents"), digest_all=True)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's subword ids, and the digest of what they decode to."""
    encoded = pieces.encode(_table(spark, folder, "documents"), decoded=True)
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words but for passages that an earlier document has, as counts and a digest."""
    cleaned = repeats.without_repeats(_table(spark, folder, "documents"), digest=True)
    return cleaned.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside fold 0 of 5."""
    docs = _table(spark, folder, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, folder, "labels"), learn_from=_fold(5) != 0)
    scored = toxicity.score_toxicity(docs, model)
    held_out = F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside fold 2 of 4."""
    labelled = language.label_languages(_table(spark, folder, "documents"), learn_from=_fold(4) != 2)
    return labelled.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain patterns' spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = private_data.find_spans(docs, private_data.learn_spans(docs))
    plain = F.filter("spans", lambda s: s["kind"].isin(*private_data.PLAIN))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number(kind) for kind in private_data.PLAIN]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the vectors of one label with a cosine of 0.93 or more."""
    return vectors.link_vectors(_table(spark, folder, "embeddings")).select("vec_id", "n_links", "component_id", "kept")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(_table(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh vector counts under the next label."""
    rows = _table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", label), F.coalesce(F.col("vec_id") % 100 == 0, F.lit(False)))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL may stay, by rule or else by the look of it."""
    model = url_filter.learn_urls(url_filter.sample_labels(spark))
    judged = url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES, model)
    return judged.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the first four principal components, one row per component."""
    white = whitening.whiten(_table(spark, folder, "embeddings"), components=4)
    each = white.select("*", F.posexplode("whitened").alias("at", "value"))
    return each.select(
        F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", "deviation",
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error",
    )

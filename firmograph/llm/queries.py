"""The corpus operators applied to a folder of tables, with production settings.

Each function takes a session and the folder, reads whole tables, and returns a row per
document, page, piece or match. Columns are named in each docstring.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmograph.llm import (budget_tree, byte_pairs, histogram_packing, impact_grid, likelihood_ratio, line_crf, noisy_channel,
                            repeated_spans, secret_ledger, shingle_join, vector_graph, web_archive, whitening)
from firmograph.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out() -> Column:
    """A fixed fifth of all documents, whose labels no model sees."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0, F.lit(False))


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as read back from web archives: page_id, payload size and digest, record type, refers_to."""
    pages, folder = table(spark, tables, "pages"), fresh_dir(spark, "archives")
    indexes = web_archive.write_index(web_archive.write_archives(pages, folder), folder)
    found = web_archive.read_captures(pages, indexes, folder)
    return found.select(F.col("page").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                        F.col("type").alias("record_type"), F.col("first").alias("refers_to"))


def trusted_style(spark: SparkSession, tables: str) -> DataFrame:
    """Base measures of every document, and whether it is kept for its likeness to trusted text."""
    return likelihood_ratio.judge(table(spark, tables, "documents"), keep=["doc_id"])


def without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What removing strings of 200 bytes that appear twice anywhere leaves of every document."""
    return repeated_spans.remove_repeats(table(spark, tables, "documents"))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted toxicity of every document."""
    documents = table(spark, tables, "documents")
    model = noisy_channel.train(documents, table(spark, tables, "labels").where(~held_out()))
    scored = noisy_channel.score(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vector_graph.nearest(table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the basic spans, all spans."""
    ledger = f"{fresh_dir(spark, 'secrets')}/ledger"
    found = secret_ledger.findings(table(spark, tables, "documents"), ledger, keep=["doc_id"])
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("findings", lambda x: x["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secret_ledger.spans(basic).cast("binary"), 256).alias("base_sha256"),
                        secret_ledger.spans(F.col("findings")).alias("spans"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id among a document's near copies."""
    return shingle_join.classes(table(spark, tables, "documents"))


def quality_model(spark: SparkSession, tables: str) -> line_crf.LineModel:
    return line_crf.train(table(spark, tables, "documents"), table(spark, tables, "labels").where(~held_out()))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted quality of every document."""
    scored = line_crf.score(table(spark, tables, "documents"), quality_model(spark, tables), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every tokenised document, with its place in sequences of 2048 tokens."""
    pieces = histogram_packing.pack_documents(table(spark, tables, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


#: Weight of a group of n tokens: n to this power, so that small groups gain on large ones.
TEMPER = 0.9


def balanced_mix(documents: DataFrame, name: str = "epoch") -> DataFrame:
    """``documents`` mixed by domain, language and source; each is in it at least once.

    Sources belong to one of four domains by their names' hash, as the tables name none.
    The budget lets the most favoured way through the data be used whole once; smaller
    groups repeat, four times at most.
    """
    levels = {"domain": F.pmod(F.crc32(F.coalesce(F.col("source").cast("string"), F.lit(""))), F.lit(4)), "lang": F.col("lang"), "source": F.col("source")}
    return budget_tree.mix(documents, levels, weight=lambda path, tokens: tokens ** TEMPER, total=once_through, max_epochs=4, name=name)


def once_through(leaves: dict[tuple, int]) -> float:
    """The smallest budget that gives every leaf its own tokens at least."""
    low = high = float(sum(leaves.values()))
    short = lambda total: any(got < leaves[path] for path, got in budget_tree.leaf_budgets(leaves, lambda _, n: n ** TEMPER, total, 4).items())
    while leaves and short(high) and high < 4 * low:
        high *= 1.05
    return high


def training_mix(spark: SparkSession, tables: str) -> DataFrame:
    """doc_id, lang, source and epoch of every use of a document in the balanced mix."""
    return balanced_mix(table(spark, tables, "documents")).select("doc_id", "lang", "source", "epoch")


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable vector along each of the first 16 principal components, with unit variance; a row for each.

    ``explained`` is the component's share of all variance, ``identity_error`` how far the
    whitened vectors' covariance is from the identity.
    """
    vectors = table(spark, tables, "embeddings")
    model, distinct = whitening.fit(vectors)
    error = whitening.identity_error(distinct, model)
    made = whitening.whiten(vectors, model, keep=["vec_id"]).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    share = F.element_at(F.lit(model.explained.tolist()).cast("array<double>"), F.col("place") + 1)
    return made.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       share.alias("explained"), F.lit(error).alias("identity_error"))


def encoded_texts(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens every document has, and digests of their ids and of the text decoded from them."""
    encoded = byte_pairs.encode(table(spark, tables, "documents"), tokenizer_file(BYTE_VOCABULARY), keep=["doc_id"], decoded="decoded")
    digest = lambda text, name: F.sha2(text.cast("binary"), 256).alias(name)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(F.array_join(F.col("ids").cast("array<string>"), ","), "ids_sha256"),
                          digest(F.col("decoded"), "decoded_sha256"))


def ranked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """item_id, rank, doc_id and score of the 20 documents that match each benchmark item best."""
    return impact_grid.search(table(spark, tables, "documents"), table(spark, tables, "benchmark"))

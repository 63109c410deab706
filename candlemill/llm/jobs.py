"""Jobs that run each corpus operator on a full table from an input directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from candlemill.llm.bpe import round_trip
from candlemill.llm.decontamination import build_contamination_report
from candlemill.llm.divergence import audit_sources
from candlemill.llm.extraction import extract_main_text
from candlemill.llm.jaccard_join import find_similarity_classes
from candlemill.llm.language import fit_language_model, identify_languages
from candlemill.llm.line_dedup import remove_repeated_lines
from candlemill.llm.neighbours import build_index, search
from candlemill.llm.packing import pack_documents
from candlemill.llm.quality import fit_quality_model, grade_quality
from candlemill.llm.resampling import sample_documents, fit_importance
from candlemill.llm.tables import repartition_small_table, read_table
from candlemill.llm.token_counts import count_tokens
from candlemill.llm.toxicity import fit_toxicity_model, score_toxicity
from candlemill.llm.vocabulary import Vocabulary, read_vocabulary


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Locate the benchmark items in each document, whether verbatim or with changed values."""
    benchmark = read_table(spark, input_dir, "benchmark")
    return build_contamination_report(_read_documents(spark, input_dir), benchmark)


def token_counts(
    spark: SparkSession,
    input_dir: str,
    tokenizer_file: str | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than ``limit`` tokens."""
    with_counts = count_tokens(
        _read_documents(spark, input_dir), load_vocabulary(tokenizer_file)
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return with_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    round_tripped = round_trip(
        _read_documents(spark, input_dir), load_vocabulary(tokenizer_file), packed=True
    )
    return round_tripped.select(
        "doc_id",
        (length("token_ids") / 4).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_grades(
    spark: SparkSession, input_dir: str, min_grade: float = 1
) -> DataFrame:
    """Grade each document, setting ``keep`` if it is at least 50% likely to reach ``min_grade``."""
    docs = _read_documents(spark, input_dir)
    model = fit_quality_model(docs, _read_training_labels(spark, input_dir), "quality")
    keep = (col("tail_probability") >= 0.5).alias("keep")
    graded = grade_quality(docs, model, min_grade)
    return graded.select(
        "doc_id", held_out(), "expected_grade", "tail_probability", keep
    )


def line_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document the three-line spans that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(read_table(spark, input_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit on the training split and predict each document's main language and language mixture."""
    docs = _read_documents(spark, input_dir)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out())))
    score = col("lang_score").alias("score")
    return predictions.select("doc_id", held_out(), "lang_pred", score, "mixture")


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit on the training labels and predict each document's probability of being toxic."""
    docs = _read_documents(spark, input_dir)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, _read_training_labels(spark, input_dir))
    )
    predicted = (col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(), col("toxicity").alias("score"), predicted
    )


def jaccard_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of matches at Jaccard >= 0.8."""
    return find_similarity_classes(_read_documents(spark, input_dir))


def nearest_neighbours(
    spark: SparkSession, input_dir: str, query_step: int = 50, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each vector whose id is divisible by ``query_step``."""
    vectors = read_table(spark, input_dir, "embeddings")
    return search(
        build_index(vectors), vectors.where(col("vec_id") % query_step == 0), k
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(
        repartition_small_table(read_table(spark, input_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_divergence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each source's divergence from others in its language and top 200 distinctive terms."""
    return audit_sources(_read_documents(spark, input_dir))


def importance_resampling(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight each document by similarity to the benchmark texts and take a 5% weighted sample."""
    docs = _read_documents(spark, input_dir)
    sampled = sample_documents(
        docs, fit_importance(docs, read_table(spark, input_dir, "benchmark"))
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, input_dir, "documents")
    pieces = pack_documents(
        docs, tokenizer_file or _tokenizer("word_bpe_49k.json"), packed=True
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    placement_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select("doc_id", "start", "length", checksum, *placement_cols)


def held_out() -> Column:
    """Flag the holdout split that these jobs never train on: 20% of ids, plus null ids."""
    fold = crc32(col("doc_id").cast("string")) % 5
    return coalesce(fold == 0, lit(True)).alias("held_out")


def load_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Read a tokenizer file; by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    return read_vocabulary(tokenizer_file or _tokenizer("byte_bpe_50k.json"))


def _tokenizer(filename: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, input_dir, "documents"))


def _read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "labels").where(~held_out())

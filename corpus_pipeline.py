"""Five-stage pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage consumes the previous stage's output and is materialized in the shared folder before the
next begins. All but the last return the ``documents`` schema. Null and duplicate handling is
documented per stage. Extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from candlemill.execution import materialize
from candlemill.llm.bpe import round_trip
from candlemill.llm.decontamination import decontaminate
from candlemill.llm.jaccard_join import drop_near_duplicates
from candlemill.llm.jobs import load_vocabulary
from candlemill.llm.language import fit_language_model, identify_languages
from candlemill.llm.line_dedup import remove_repeated_lines, get_texts_before_dedup
from candlemill.llm.tables import repartition_small_table, read_table
from candlemill.llm.tasks import sanitise_text
from candlemill.sources.files import path_exists

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the dominant language and drop documents where its share is below half.

    The model is trained on the documents' own labels. If there are no labels, only texts without
    any letters are dropped. Null and empty texts are always dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}")).select(*COLUMNS)
    identified = identify_languages(docs, model).where(
        col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    return identified.withColumn("lang", col("lang_pred")).select(*COLUMNS)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop documents left empty.

    Null and blank texts are also dropped. Rows with the same id and text get the same result.
    """
    deduplicated = remove_repeated_lines(docs).where(col("text").rlike(r"\S"))
    return deduplicated.withColumn("n_chars", length("text").cast("long")).select(
        *COLUMNS
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Line deduplication removes the lines that near duplicates share, leaving only a fragment of the
    later document. Modified documents are therefore compared on both their current text and their
    original text in ``documents``. Rows with a null id or no words are retained, and identical rows
    are either all kept or all dropped.
    """
    original_texts = None
    if path_exists(spark, f"{sf_dir}/documents.parquet"):
        original_texts = materialize(
            get_texts_before_dedup(docs, read_table(spark, sf_dir, "documents"))
        )
    return drop_near_duplicates(docs, earlier=original_texts).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item; null and empty texts are retained."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark")).select(*COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with token ids (treating null as empty) and flag whether it round-trips."""
    return round_trip(docs, load_vocabulary()).select(
        *(name for name in COLUMNS if name != "text"),
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitise_text()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = repartition_small_table(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

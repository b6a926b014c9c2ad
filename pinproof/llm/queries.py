"""Predefined reports, each applying one corpus operator to a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinproof.llm import (
    alignment,
    credentials,
    decontamination,
    language,
    main_text,
    mixing,
    packing,
    personal_data,
    personal_rules,
    posting_lists,
    simhash,
    toxicity,
)
from pinproof.llm.tokenizing import load_tokenizer
from pinproof.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SOURCE_WEIGHTS = (1, 2, 3)
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return true for the third of the documents whose labels must be excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document and their associated credential parts."""
    secrets = credentials.find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [detector.kind for detector in credentials.DETECTORS]
    base_kinds = [
        detector.kind for detector in credentials.DETECTORS if detector.strong
    ]
    return _summarize_spans(secrets, kinds, base_kinds)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    return docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        toxicity.toxicity_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.make_cyclic_weight_fn(SOURCE_WEIGHTS)).usage()


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and a digest of the matched benchmark items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.with_overlap(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth vector, with the measured ``recall``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 100 = 0")
    index = posting_lists.build_index(embeddings)
    hits = posting_lists.search(index, queries)
    return hits.withColumn(
        "recall", F.lit(posting_lists.measure_recall(index, queries, hits))
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a network trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    prediction = language.identify_language(F.col("text"), model)
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    ).selectExpr("doc_id", "held_out", "guess.lang AS lang_pred", "guess.score")


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using a classifier trained on the corpus itself."""
    docs = read_table(spark, data_dir, "documents")
    spans = personal_data.detect_pii_spans(
        F.col("text"), personal_data.fit_span_model(docs)
    )
    kinds = [pii_type.name for pii_type in personal_rules.PII_TYPES]
    base_kinds = [
        pii_type.name for pii_type in personal_rules.PII_TYPES if pii_type.base
    ]
    return _summarize_spans(
        docs.select("doc_id", spans.alias("spans")), kinds, base_kinds
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed by rule, falling back to host reputation."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES, verdicts_only=True
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's alignment between two tokenizers and how frequent its links are."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_a, tokenizer_b = (
        load_tokenizer(name, plain_specials=True) for name in ALIGNED_TOKENIZERS
    )
    index = alignment.align_corpus(
        docs,
        tokenizer_a,
        tokenizer_b,
        lambda groups: F.when(groups != "", F.sha2(groups, 256)).otherwise(""),
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return index.document_scores().selectExpr(
        "doc_id", *count_cols, "groups AS groups_sha256"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each tokenized document chunk in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(PACKING_TOKENIZER)
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    hashed_chunks = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(hashed_chunks, SEQUENCE_TOKENS).pieces


def _summarize_spans(
    doc_spans: DataFrame, kinds: Sequence[str], base_kinds: Sequence[str]
) -> DataFrame:
    """Return counts and a digest of the base spans, plus all spans as ``kind:start:end,...``."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.struct(
                span.start.alias("start"),
                F.array_position(F.lit(list(kinds)), span.kind).alias("order"),
                F.concat_ws(":", span.kind, span.start, span.end).alias("entry"),
            ),
        )
        return F.array_join(F.sort_array(entries)["entry"], ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    base_spans = F.filter("spans", lambda span: span.base)
    return doc_spans.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )

"""Queries that apply the corpus operators to the tables in a data directory and return auditable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import (
    bpe,
    language,
    minhash,
    packing,
    secret_scan,
    threshold_search,
    toxicity,
    warc,
)
from clicktide.llm.tokenizing import resolve_vocabulary_path
from clicktide.session import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_toxicity_holdout() -> Column:
    """Return a predicate for the third of documents whose labels are held out of toxicity model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def is_language_holdout() -> Column:
    """Return a predicate for the quarter of documents held out of language model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern-matched spans, and all ``spans``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    return secret_scan.scan_secrets(docs, secret_scan.common_identifiers(docs)).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERN_KINDS),
        F.sha2(serialize_spans(filter_spans(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.NOVEL_KIND),
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by quantized inner product for each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", threshold_search.quantize("embedding").alias("vector")
    )
    return threshold_search.top_k_inner_products(
        vectors.filter("vec_id % 100 = 0"), vectors
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, and whether its label was held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_toxicity_holdout())
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        predicted,
        "passages",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~is_language_holdout()))
    predictions = language.identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id",
        is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC to the new directory ``archive_dir``, then read back each page's record metadata."""
    archive_dir = archive_dir or new_scratch_path(spark, "web-archive")
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    headers = F.col("headers")
    revisit_bytes = F.when(
        headers["warc-type"] == "revisit",
        F.col("http_headers")["content-length"].cast("bigint"),
    )
    return warc.read_warc(spark, archive_dir).select(
        warc.parse_page_id(headers["warc-record-id"]).alias("page_id"),
        revisit_bytes.otherwise(F.length("payload")).alias("payload_bytes"),
        F.substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        headers["warc-type"].alias("record_type"),
        warc.parse_page_id(headers["warc-refers-to"]).alias("refers_to"),
        "error",
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text) AS shingle
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return minhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), minhash.MinHash(shingle_words=4)
    )


def document_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into chunks of at most 1,024 tokens, each with its token ids and their checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return chunks.select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk when the corpus is packed into sequences of 1,024 tokens."""
    chunks = document_chunks(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.pack_chunks(chunks.drop("token_ids"))

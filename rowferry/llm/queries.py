"""Report queries that run the corpus operators on a directory of tables with production settings.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic) and
``embeddings`` (vec_id, embedding). A quarter of the documents is held out from training, so the
reports also show how well the models perform on unseen data.

Where a result can be expressed in SQL, a constant next to the function holds the DuckDB query.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.llm.embedding_dedup import find_embedding_duplicates
from rowferry.llm.exact_dedup import find_exact_duplicates
from rowferry.llm.jaccard_join import JaccardJoin
from rowferry.llm.language import identify_language, learn_profiles
from rowferry.llm.license_templates import STANDARD_TEMPLATES
from rowferry.llm.licenses import scan_licenses
from rowferry.llm.packing import tokenize_into_pieces, assign_sequences
from rowferry.llm.sentence_pieces import encode_pieces
from rowferry.llm.substring_dedup import remove_duplicate_spans
from rowferry.llm.token_automata import Template
from rowferry.llm.tokenizing import tokenizer_path
from rowferry.llm.toxicity import fit_toxicity, score_toxicity

PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOXICITY_THRESHOLD = 0.3

# Short phrases that identify a license regardless of context.
BASE_PHRASES = (
    Template("mit-phrase", "mit", "under the mit license"),
    Template("apache-2-phrase", "apache-2", "apache license version 2"),
    Template("cc-by-nc-phrase", "cc-by-nc", "cc by nc"),
)

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split. Rows with a null id are in neither it nor the held-out split."""
    return df.where(_fold_id() != 2)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licenses, base phrase positions and best match score (0 if none)."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    base_names = [phrase.name for phrase in BASE_PHRASES]
    matches = F.col("matches")
    base_matches = F.filter(matches, lambda match: match["template"].isin(base_names))

    def format_labels(matches_col: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches_col["label"])), ",")

    return scan_licenses(docs, (*BASE_PHRASES, *STANDARD_TEMPLATES)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["score"]), F.lit(0.0)).alias("score"),
    )


BASE_LICENSE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT doc_id,
        regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, len(words) + 1)]) AS ahead
    FROM split
),
found AS (
    FROM places JOIN (VALUES {", ".join(str((p.markup, p.label)) for p in BASE_PHRASES)})
        phrases(phrase, label) ON starts_with(ahead || ' ', phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY ALL
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence from a model fit on the training split."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, filter_training_rows(read_table(spark, sf_dir, "labels"))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", predicted, "evidence"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words that span deduplication removes per document and hash the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    text_hash = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return remove_duplicate_spans(docs).select(
        "doc_id", "n_words", "n_removed", text_hash
    )


REPEATED_PASSAGES_SQL = r"""
WITH words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
),
windows AS (
    SELECT *, count(*) OVER ahead = 35 AS is_whole, md5(string_agg(word, ' ') OVER ahead) AS wording
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM (SELECT *, is_whole AND count(*) OVER (PARTITION BY wording) > 1 AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def sentence_piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_path(SENTENCEPIECE_MODEL), verify=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "round_trips"
    )


def embedding_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's matches and component at a cosine similarity threshold of 0.9."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each piece's position in the packed 4096-token sequences and the CRC of its ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, sf_dir, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return assign_sequences(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component at a Jaccard threshold of 0.75 on five-word shingles."""
    components = JaccardJoin(read_table(spark, sf_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]) AS shingles
    FROM split
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, reached FROM links JOIN reach r(other, reached) USING (other)
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id,
    doc_id = component_id AS kept
FROM sets JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = identify_language(
        docs.select("doc_id", "text"), learn_profiles(filter_training_rows(docs))
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each as kept."""
    docs = read_table(spark, sf_dir, "documents")
    return find_exact_duplicates(docs, keep="largest").drop("document_key")


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _fold_id() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4


def _is_held_out() -> Column:
    return _fold_id().eqNullSafe(2).alias("held_out")

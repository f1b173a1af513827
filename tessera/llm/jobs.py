"""The corpus operators applied to the tables of one data folder.

Each job takes a session and the folder that holds ``documents``, ``pages`` and ``benchmark``
as Parquet.  Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_dups import exact_duplicates
from tessera.llm.language import fit, identified
from tessera.llm.leaks import contained_items
from tessera.llm.near_dups import near_duplicates
from tessera.llm.packing import packed
from tessera.llm.page_text import main_text
from tessera.llm.passages import without_repeated_passages
from tessera.llm.pieces import encoded
from tessera.llm.ranking import ranked
from tessera.llm.token_counts import token_counts
from tessera.llm.tokens import TokenizerFile
from tessera.llm.url_rules import judged_urls
from tessera.llm.vector_codes import codes
from tessera.llm.warc import read_records, write_archive
from tessera.session import Tables, workspace

MAX_TOKENS = 2048
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS norm FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY norm) AS keep_id, count(*) OVER (PARTITION BY norm) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY norm) AS kept, sha256(norm) AS text_sha256
FROM t"""

URL_VERDICTS_SQL = r"""
WITH u AS (SELECT page_id, translate(coalesce(regexp_extract(url, '^[^:]*://([^/?#]*)', 1), ''),
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                  coalesce(regexp_extract(url, '^[^:]*://[^/?#]*([^?#]*)', 1), '') AS path FROM pages),
r AS (SELECT *, CASE WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
                     WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
                     WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
                     WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/' END AS rule FROM u)
SELECT page_id, host, path, rule, CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict FROM r"""


RANKED_DOCUMENTS_SQL = r"""
WITH d AS (SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
b AS (SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
size AS (SELECT doc_id, count(*) AS n FROM d GROUP BY doc_id),
total AS (SELECT count(*) AS texts, sum(n)::BIGINT AS terms FROM size),
tf AS (SELECT doc_id, term, count(*) AS tf FROM d WHERE term IN (SELECT term FROM b) GROUP BY doc_id, term),
weight AS (SELECT term, floor(1000 * ln((2 * texts + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM tf, total GROUP BY term, texts),
impact AS (SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * texts) // terms))) AS part
           FROM tf JOIN size USING (doc_id) JOIN weight USING (term), total),
scored AS (SELECT item_id, doc_id, sum(part)::BIGINT AS score FROM b JOIN impact USING (term) GROUP BY item_id, doc_id),
ranked AS (SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score FROM scored WHERE score > 0)
SELECT * FROM ranked WHERE rank <= 20"""


def word_tokenizer() -> TokenizerFile:
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), words_apart=True)


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with the same text but for white space, and the one of each group that stays."""
    return exact_duplicates(Tables(spark, folder)("documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80 % of a benchmark item's five-word shingles."""
    tables = Tables(spark, folder)
    return contained_items(tables("documents"), tables("benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by hash of the id, is held out of training."""
    docs = Tables(spark, folder)("documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = identified(docs.select("doc_id", "held_out", "text"), fit(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is left."""
    found = without_repeated_passages(Tables(spark, folder)("documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return packed(Tables(spark, folder)("documents"), word_tokenizer(), MAX_TOKENS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC bundles and report every record as read back from them."""
    index = write_archive(Tables(spark, folder)("pages"), workspace(spark, "warc-bundles"))
    return read_records(index).drop("payload").withColumnRenamed("id", "page_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, with a count cache that lives as long as this run."""
    return token_counts(Tables(spark, folder)("documents"), word_tokenizer(), workspace(spark, "token-count-cache"), MAX_TOKENS)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return main_text(Tables(spark, folder)("pages"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block every page, and by which rule."""
    return judged_urls(Tables(spark, folder)("pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(Tables(spark, folder)("documents"), shingle=4)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, as a digest, and a digest of the text decoded from them."""
    model = TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = encoded(Tables(spark, folder)("documents"), model, round_trip=True)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """An eight-byte code for every embedding, with the error that it makes."""
    return codes(Tables(spark, folder)("embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their terms."""
    tables = Tables(spark, folder)
    return ranked(tables("documents"), tables("benchmark"))

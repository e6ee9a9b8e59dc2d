"""Jobs over the corpus tables (documents, labels, benchmark, pages) in one folder, each a DataFrame of one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmart.llm import byte_model, decontamination, language, licenses, merkle, personal_data, simhash, token_files, toxicity, word_bpe
from marketmart.llm.storage import new_folder, with_value
from marketmart.llm.url_rules import UrlRule, judge_urls

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)
END_OF_DOCUMENT = 2


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def tokenizer_spec(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def fold(id_col: str, folds: int) -> Column:
    """A fixed fold of each id, from 0, by the CRC-32 of its decimal text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, docs: DataFrame, base_dir: str) -> toxicity.SeverityModel:
    return toxicity.fit_severity(docs, spark.read.parquet(f"{base_dir}/labels.parquet"), F.col("toxic"))


def text_severity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its expected severity from 0 to 2 and whether it is toxic (more likely graded above 0 than not)."""
    docs = documents(spark, base_dir)
    scored = docs.select("doc_id", toxicity.severity(F.col("text"), toxicity_model(spark, docs, base_dir)).alias("s"))
    return scored.select("doc_id", F.col("s.expected").alias("expected_severity"), (F.col("s.grade") > 0).alias("toxic"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The benchmark items that documents hold: one row per document and item, with the number of agreeing words."""
    found = decontamination.benchmark_items(F.col("text"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    leaks = documents(spark, base_dir).select("doc_id", F.explode(found).alias("leak"))
    return leaks.select("doc_id", F.col("leak.item").alias("item_id"), F.col("leak.words").alias("matched_words"))


def text_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the predicted language and its score. Documents of fold 0 of 5 are held out from learning."""
    docs = documents(spark, base_dir)
    prototypes = language.fit_languages(docs.where(fold("doc_id", 5) != 0))
    found = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), language.language(F.col("text"), prototypes).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), F.col("l.score").alias("score"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its SimHash in hexadecimal and the smallest document id of its group of near copies."""
    groups = simhash.near_duplicate_groups(documents(spark, base_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def encoded_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, the number of its word-level BPE tokens, and digests of its ids and of the text they decode to."""
    spec = tokenizer_spec("word_bpe_49k.json", tokenizer_dir)
    ids = documents(spark, base_dir).select("doc_id", word_bpe.encode(F.col("text"), spec).alias("ids"))
    decoded = ids.withColumn("decoded", word_bpe.decode(F.col("ids"), spec))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_stream(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents' token ids to files and read them back: each document's place in the stream, length and checksum."""
    folder = new_folder(spark, "token-files")
    spec = tokenizer_spec("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(documents(spark, base_dir), spec, folder, END_OF_DOCUMENT)
    checksum = token_files.ids_checksum(token_files.token_ids(spark, folder))
    return token_files.read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", checksum.alias("ids_crc32"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page, its host and path, the URL rule that decides, and the verdict."""
    return judge_urls(spark.read.parquet(f"{base_dir}/pages.parquet"), URL_RULES)


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its log10 probability by a byte model and by word frequency. Documents of fold 2 of 7 are held out from learning."""
    scored = byte_model.score_texts(documents(spark, base_dir), fold("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices in documents, with the licence that each is most like."""
    return licenses.scan_licenses(documents(spark, base_dir))


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the fingerprints of its text and of an edited text, and how alike fingerprints are.

    In the edited text, the last half of the characters gives way to as many from the start of the next document by id.
    ``near_edited`` compares the document with its edited text, ``near_next`` with the next document.
    """
    text = F.coalesce("text", F.lit(""))
    marked = with_value(documents(spark, base_dir).select("doc_id", text.alias("text")), "fingerprint", merkle.fingerprint(F.col("text")))
    marked = marked.select("doc_id", F.struct("text", "fingerprint").alias("own"))
    pairs = merkle.with_next(marked, "doc_id", "own", "next", documents(spark, base_dir).select("doc_id")).withColumn("n_chars", F.length("own.text").cast("bigint"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("own.text", 1, F.col("n_chars").cast("int") - half), F.substring("next.text", 1, half))
    edited = with_value(with_value(pairs, "edited", edited), "edited_fingerprint", merkle.fingerprint(F.col("edited")))
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "own.fingerprint",
        "edited_fingerprint",
        merkle.likeness(F.col("own.fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        merkle.likeness(F.col("own.fingerprint"), F.col("next.fingerprint")).alias("near_next"),
    )


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its sure e-mail, IP, card and phone spans counted, a digest of their places, and all spans found."""
    found = personal_data.find_personal_data(documents(spark, base_dir))
    found = found.withColumn("sure", F.filter("spans", lambda s: s["sure"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    listed = personal_data.span_list
    return found.select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(F.col("sure")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )

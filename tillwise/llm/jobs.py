"""Jobs that run each corpus operator on the full ``documents`` table with production settings.

Each job returns a compact report with one row per document or piece. Call the operators directly
for the spans, token ids and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tillwise.llm.chunks import utf8
from tillwise.llm.corpus import read_documents, read_trusted_ids, table_location
from tillwise.llm.language import fit_language_model, identify_languages
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.mixing import MixConfig, sample_mix
from tillwise.llm.packing import bucket_sequences, decompose
from tillwise.llm.quality import fit_likelihood_ratios, evaluate_quality
from tillwise.llm.secret_rules import BASE_RULES
from tillwise.llm.secret_scan import find_secrets
from tillwise.llm.sharding import Shards, reshard
from tillwise.llm.simhash import near_duplicate_groups
from tillwise.llm.token_files import read_token_files, write_token_files
from tillwise.llm.tokens import Encoder, resolve_tokenizer_path
from tillwise.sources.scratch import allocate_scratch_dir

TOKENIZER = "word_bpe_49k.json"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SEQUENCE_TOKENS = 2048
PACKING_END_ID = 1
FILE_END_ID = 2
MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_repeats=2)
SHARDS = 40


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the lowest id in its near-duplicate connected component."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the base rules and resembles the trusted documents."""
    docs = read_documents(spark, data_dir)
    quality_df = evaluate_quality(
        docs, fit_likelihood_ratios(docs, read_trusted_ids(spark, data_dir))
    )
    return quality_df.select(
        *(name for name in quality_df.columns if name != "score"), "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return bucket_sequences(
        pieces_with_checksums(read_documents(spark, data_dir)).drop("ids")
    )


def pieces_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into tokenized pieces and add a CRC32 checksum of each piece's token ids."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces_df = decompose(
        docs,
        Encoder(docs.sparkSession, tokenizer_path, PACKING_END_ID),
        SEQUENCE_TOKENS,
    )
    position_cols = ["doc_id", "start", "length"]
    return pieces_df.select(
        *position_cols, _ids_crc32(), *pieces_df.drop(*position_cols).columns
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as binary token files, then read them back and summarize each document."""
    path = output_dir or allocate_scratch_dir(spark, "tokens").path
    encoder = Encoder(
        spark, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), FILE_END_ID
    )
    write_token_files(read_documents(spark, data_dir), path, encoder)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    return identify_languages(docs, fit_language_model(docs.where(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("spans").alias("n_spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the base rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word positions of base rule matches."""
    base_detections = F.filter("detections", lambda detection: detection.base)
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections.first_word).alias("first_word"),
        array_max(base_detections.first_word).alias("last_word"),
        array_join(sort_array(array_distinct(base_detections.label)), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    mix_df = sample_mix(read_documents(spark, data_dir), MIX_CONFIG)
    return mix_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reshard the table's files into equal shards, then read them back and summarize each document."""
    input_shards = Shards.one_per_file(
        spark, table_location(spark, data_dir, "documents").path
    )
    output_shards = reshard(
        input_shards,
        [1] * SHARDS,
        output_dir or allocate_scratch_dir(spark, "shards").path,
    )
    return output_shards.rows().select(
        "document.doc_id",
        "size",
        crc32(utf8("document.text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _ids_crc32() -> Column:
    return crc32("ids").alias("ids_crc32")

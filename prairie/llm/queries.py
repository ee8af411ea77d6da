"""The corpus operators applied to a folder of landed tables, with production settings.

Each function takes a session and the folder that holds ``documents.parquet`` and the
other tables, and returns one DataFrame. Tokenizer files come from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prairie.llm import (
    conversation_trie,
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    repeated_lines,
    repeats,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from prairie.sources.storage import shared_folder

END_ID = 1
CONTEXT_TOKENS = 4096
DOMAIN_WEIGHTS = {"good": 0.9, "poor": 0.08, "toxic": 0.02}
MIX_EPOCHS = 1.2
COMMON_LINE_DOCUMENTS = 10
LINE_BATCHES = 4


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def encode_corpus(corpus: DataFrame) -> DataFrame:
    """Write the corpus as token files in the shared folder and read them back."""
    spark = corpus.sparkSession
    folder = shared_folder(spark, "tokens")
    token_files.write_token_files(corpus, folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_files.read_token_files(spark, folder)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the corpus's token files."""
    return encode_corpus(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows the model's context."""
    return token_counts.count_tokens(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), CONTEXT_TOKENS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is worth training on."""
    return quality.judge_quality(documents(spark, folder))


def fold(column: str = "doc_id") -> Column:
    """One of five folds, fixed by the id's digits."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold() != 0)
    scores = toxicity.score_toxicity(documents(spark, folder), labels)
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", "predicted")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other values in its slots."""
    return decontamination.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def domain_mix(
    corpus: DataFrame, folder: str, targets: dict[str, float], epochs: float, least_rate: float = 0.0
) -> DataFrame:
    """Rates that bring the domains of the labels to their target weights."""
    labels = corpus.sparkSession.read.parquet(f"{folder}/labels.parquet")
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return mixing.mix_to_targets(corpus, labels.select("doc_id", domain.alias("domain")), targets, epochs, least_rate)


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domains, and how often it is drawn to reach the target weights."""
    return domain_mix(documents(spark, folder), folder, DOMAIN_WEIGHTS, MIX_EPOCHS)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms.

    The key comes from ``PSEUDONYM_KEY``. Without it each call draws its own, which nobody
    keeps: equal values still get equal pseudonyms, but there is no way back.
    """
    key = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)
    return pseudonyms.pseudonymise(documents(spark, folder), key)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere too."""
    return repeats.remove_repeats(documents(spark, folder))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text, under a model learned from the texts outside fold 1."""
    return language_model.score_texts(documents(spark, folder), fold() == 1)


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every opening that conversations share, and what storing it once saves."""
    turns = conversation_trie.conversation_turns(spark.read.parquet(f"{folder}/conversations.parquet"))
    return conversation_trie.prefix_trie(conversation_trie.branch_off(turns))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    corpus = documents(spark, folder)
    runs = repeated_lines.LineRuns(COMMON_LINE_DOCUMENTS)
    for batch in repeated_lines.file_batches(corpus, LINE_BATCHES):
        runs.add(batch)
    return repeated_lines.drop_common_lines(corpus, runs.common())

"""Token counts, with totals by source, language and tokenizer version maintained incrementally from signed deltas.

Totals are additive. An insert adds a document's count, a delete subtracts it, and a revision does both,
so an update tokenises only the changed documents and never rescans the corpus.
"""

import base64
import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wattledger.llm.batches import with_batch_udf_column
from wattledger.llm.documents import text_string
from wattledger.paths import glob_paths, move_folder

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 1024 * 1024
GROUP_KEYS = ("source", "lang", "tokenizer_version")
TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents bigint, n_tokens bigint"

# Pre-tokenisation pattern, applied before the BPE merges of a .tiktoken rank file.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# SPLIT_PATTERN treats a whitespace run as one piece, but very long runs overflow the regex engine's stack.
_LONG_WHITESPACE_CHARS = 100_000
_WHITESPACE_PATTERN = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_WHITESPACE_PATTERN})({_WHITESPACE_PATTERN}{{{_LONG_WHITESPACE_CHARS},}})(?={_WHITESPACE_PATTERN}|\Z)"
)


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``tokenizer_version`` to every row. Null and empty texts have zero tokens.

    The vocabulary is a ``.tiktoken``, ``.json`` or ``.model`` file on the driver, and defaults to
    ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``. The version is the file name plus a hash of its contents.
    No special tokens are added, and special token strings in the input are encoded as ordinary text.
    """
    path = Path(
        vocabulary_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    if (
        path.suffix not in _COUNTER_BUILDERS
        or path.stat().st_size > MAX_VOCABULARY_BYTES
    ):
        raise ValueError(
            f"{path} must end in {', '.join(_COUNTER_BUILDERS)} and have at most {MAX_VOCABULARY_BYTES} bytes."
        )
    content = path.read_bytes()
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(content)
    build_counter = _COUNTER_BUILDERS[path.suffix]
    counter_cache = []

    def count_batch(texts: list[str]) -> Iterator[int]:
        if not counter_cache:
            counter_cache.append(build_counter(broadcast_vocabulary.value))
        return map(counter_cache[0], texts)

    counts_df = with_batch_udf_column(
        docs, "n_tokens", "bigint", count_batch, text_string()
    )
    return counts_df.withColumn(
        "tokenizer_version",
        lit(f"{path.name}@{hashlib.sha256(content).hexdigest()[:12]}"),
    )


def to_insert_deltas(counts: DataFrame) -> DataFrame:
    """Convert :func:`count_tokens` output to insert deltas. Duplicates are counted, since training reads every row."""
    return counts.selectExpr(
        *GROUP_KEYS, "1L AS n_documents", "coalesce(n_tokens, 0L) AS n_tokens"
    )


def deletes(counts: DataFrame) -> DataFrame:
    """Return the negative deltas that reverse an earlier insert of these counts."""
    return to_insert_deltas(counts).selectExpr(
        *GROUP_KEYS, "-n_documents AS n_documents", "-n_tokens AS n_tokens"
    )


def revisions(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the deltas for documents whose token count, source, language or tokenizer changed."""
    return deletes(old_counts).union(to_insert_deltas(new_counts))


class TokenLedger:
    """Token totals persisted in a directory accessible to all executors.

    Each commit is a numbered subdirectory containing the batch's aggregated deltas, the new totals and all committed
    batch ids. It is written to a staging directory and published with a single rename, so an interrupted commit
    leaves the totals unchanged. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per non-empty group, including those with a null source or language."""
        return self._read(self._last_commit(), "totals", TOTALS_SCHEMA)

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch idempotently and return whether it was new.

        Batches may arrive in any order, and an already committed batch is skipped without evaluating its deltas.
        Raises ``ValueError`` and leaves the totals unchanged if the batch would make a total negative.
        """
        last_version = self._last_commit()
        batches_df = self._read(last_version, "batches", "batch_id string")
        if not batches_df.filter(col("batch_id") == batch_id).isEmpty():
            return False
        staging_dir = f"{self._folder}/staged/{uuid.uuid4().hex}"
        net_deltas_df = self._write(_sum_deltas(deltas), f"{staging_dir}/deltas")
        totals_df = _sum_deltas(
            self._read(last_version, "totals", TOTALS_SCHEMA).unionByName(net_deltas_df)
        )
        if (
            negative_row := self._write(totals_df, f"{staging_dir}/totals")
            .filter("n_documents < 0 OR n_tokens < 0")
            .first()
        ):
            raise ValueError(
                f"Batch {batch_id} deletes more than was inserted: {negative_row.asDict()}"
            )
        self._write(
            batches_df.union(self._spark.range(1).select(lit(batch_id))).repartition(1),
            f"{staging_dir}/batches",
        )
        move_folder(self._spark, staging_dir, self._commit_folder(last_version + 1))
        return True

    def _last_commit(self) -> int:
        commit_paths = glob_paths(self._spark, f"{self._folder}/commits", "[0-9]*")
        return max((int(path.rpartition("/")[2]) for path in commit_paths), default=0)

    def _commit_folder(self, version: int) -> str:
        return f"{self._folder}/commits/{version:010d}"

    def _read(self, version: int, table: str, schema: str) -> DataFrame:
        paths = [f"{self._commit_folder(version)}/{table}"] if version else []
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, path: str) -> DataFrame:
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sums_df = deltas.groupBy(*GROUP_KEYS).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums_df.filter("n_documents != 0 OR n_tokens != 0")


# Tokenizer libraries are imported lazily, so only the one in use has to be installed.
def _build_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count_text_tokens(text: str) -> int:
        parts = (
            _LONG_WHITESPACE_PATTERN.split(text)
            if len(text) >= _LONG_WHITESPACE_CHARS
            else [text]
        )
        total = sum(len(encoding.encode_ordinary(part)) for part in parts[0::2])
        for whitespace_run in parts[1::2]:
            whitespace_encoding = tiktoken.Encoding(
                "blank", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={}
            )
            total += len(whitespace_encoding.encode_ordinary(whitespace_run))
        return total

    return count_text_tokens


def _build_huggingface_counter(content: bytes) -> Callable[[str], int]:
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _build_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(model.encode(text))


_COUNTER_BUILDERS = {
    ".tiktoken": _build_tiktoken_counter,
    ".json": _build_huggingface_counter,
    ".model": _build_sentencepiece_counter,
}

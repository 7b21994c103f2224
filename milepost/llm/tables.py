"""Readers for the corpus Parquet tables, and tokenizer path resolution."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from milepost.errors import MissingInputError
from milepost.sources.storage import Location

# Vocabulary files used by the named queries and the pipeline.
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_BPE_FILE = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class CorpusTables:
    """Reader for a directory with one ``<name>.parquet`` file or subdirectory per table."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Corpus documents: doc_id, text, lang, source and n_chars."""
        return self._read("documents")

    @property
    def benchmark(self) -> DataFrame:
        """Evaluation items that must be excluded from the training data: item_id and text."""
        return self._read("benchmark")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: doc_id, quality (0 or 1) and toxic (0 or 1)."""
        return self._read("labels")

    @property
    def conversations(self) -> DataFrame:
        """One row per chat message: conv_id, turn, role and text."""
        return self._read("conversations")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            (Location(self.spark, self.folder) / f"{name}.parquet").require().path
        )


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file on the submitting machine. The directory defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)

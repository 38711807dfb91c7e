"""Text scoring with an interpolated modified Kneser-Ney n-gram model.

The model follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998), with no vocabulary or n-gram pruning. Spark counts the words and n-grams and
stores them as sorted hash arrays. Scoring tasks memory-map these, so scoring needs no shuffle.

Texts are split into words, ASCII-lowercased and terminated with an end token. Start tokens pad the
context of the first tokens, and all out-of-vocabulary words map to a single unknown token.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from math import ceil
from posixpath import basename
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, lit, pmod, struct, zeroifnull

from lapsemart.llm import ngram_counts
from lapsemart.llm.batches import narrow, lengths_to_offsets, text_slices
from lapsemart.llm.corpus import sanitize_text
from lapsemart.llm.hash_arrays import HashMapLayout, MappedHashMap, extend_hash
from lapsemart.sources.filesystem import Folder
from lapsemart.sources.scratch import materialize, scratch_path

# Id 0 is reserved for out-of-vocabulary words. Word ids begin after the start token's id.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_TOKEN = b"\n"
_METADATA_FILE = "model.json"
_MOUNTED_SCHEMES = ("file",)
_BYTES_TO_COUNT = 8 << 20
_BYTES_TO_SCORE = 4 << 20
_SCORE_COLUMN_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "unigram_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class KneserNeyModel:
    """Metadata for a trained model, whose tables are stored in two subfolders of ``folder``."""

    folder: str
    name: str
    order: int
    tokens: int
    distinct_tokens: int
    shard_entries: int
    # For each order, the discounts for counts of 0, 1, 2 and 3+.
    discounts: tuple = ()
    # Count fields of the empty context, in the same layout as those of a lower-order n-gram.
    root: tuple = ()

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> KneserNeyModel:
        folder = Folder(spark, model_dir)
        return cls(
            **json.loads(folder.read_text(_METADATA_FILE)) | {"folder": folder.uri}
        )

    @property
    def vocabulary(self) -> HashMapLayout:
        """Layout of the map from token hash to token id and count."""
        return HashMapLayout(
            "words", self._shards(self.distinct_tokens), 2, whole_hashes=True
        )

    @property
    def ngrams(self) -> list[HashMapLayout]:
        """Layouts of the maps from n-gram hash to count fields, one per order starting at 1."""
        widths = [ngram_counts.LOWER_ORDER_COUNT_FIELDS] * (self.order - 1) + [1]
        num_shards = self._shards(self.tokens)
        return [
            HashMapLayout(f"order{n}", num_shards, width)
            for n, width in enumerate(widths, 1)
        ]

    def part(self, spark: SparkSession, name: str) -> Folder:
        # Spark identifies distributed folders by basename, so it must be unique to the model.
        return Folder(spark, f"{self.folder}/{name}-{self.name}")

    def _shards(self, num_entries: int) -> int:
        return max(1, ceil(num_entries / self.shard_entries))


def train_model(
    documents: DataFrame,
    order: int = 3,
    model_dir: str | None = None,
    shard_entries: int = 1 << 20,
) -> KneserNeyModel:
    """Train on each row's full ``text`` and save the model to a new folder on shared storage.

    Without ``model_dir``, the model only lasts until the application ends. ``shard_entries`` bounds
    task memory and does not affect scores. Null text is treated as empty, and rows are not
    deduplicated. A model trained on empty input has no vocabulary and gives any text probability 1.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(sanitize_text().alias("text"))
    folder = Folder(spark, model_dir or scratch_path(spark))
    if folder.has(_METADATA_FILE):
        raise FileExistsError(f"There is already a model in {folder.uri}")

    token_counts = texts.mapInArrow(_count_tokens, "hash long, count long")
    token_counts = materialize(
        token_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = token_counts.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    model = KneserNeyModel(
        folder.uri, uuid4().hex, order, num_tokens, vocab_size, shard_entries
    )
    _store_vocabulary(token_counts, model)
    _store_ngrams(texts, model)
    model = _with_discounts(spark, model)
    folder.create_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def score_documents(documents: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add language model scores for each row's full ``text``.

    ``score`` is the log10 probability and ``perplexity`` is the inverse probability per token.
    ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``unigram_score`` is a
    baseline: the log10 probability under a unigram model with add-0.5 smoothing.

    Null or empty text is scored as just the end token. Rows are scored independently, so nulls in
    other columns, duplicate rows and empty input pass through. Existing score columns are replaced.
    """
    spark = documents.sparkSession
    words_dir, ngrams_dir = (
        _SharedDirectory(model.part(spark, n)) for n in ("words", "ngrams")
    )

    @arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in _SCORE_COLUMN_TYPES.items())
    )
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = words_dir.open(model.vocabulary)
        tables = [ngrams_dir.open(layout) for layout in model.ngrams]
        for batch in batches:
            for texts in text_slices(batch, _BYTES_TO_SCORE):
                yield _score_texts(texts, model, vocabulary, tables)

    input_df = documents.drop(*_SCORE_COLUMN_TYPES, "perplexity")
    scored_df = input_df.select(
        struct("*").alias("row"), score(sanitize_text()).alias("scores")
    )
    perplexity = F.pow(10, -col("scores.score") / col("scores.n_tokens"))
    return scored_df.select("row.*", "scores.*", perplexity.alias("perplexity"))


class _SharedDirectory:
    """Worker access to a fully written folder: direct if mounted, otherwise via a local cache."""

    def __init__(self, folder: Folder) -> None:
        self._files, self._path = folder.in_arrow()
        self._is_mounted = folder.uri.partition(":")[0] in _MOUNTED_SCHEMES

    def open(self, layout: HashMapLayout) -> MappedHashMap:
        if self._is_mounted:
            return MappedHashMap(layout, self._path)
        # Only local files can be memory-mapped, so cache in the executor's SparkFiles directory.
        cache_dir = f"{SparkFiles.getRootDirectory()}/{basename(self._path)}"
        return MappedHashMap(layout, cache_dir, origin=(self._files, self._path))


class _TokenBatch:
    """Concatenated tokens of a batch of texts, dictionary-encoded as ``codes`` into ``hashes``."""

    def __init__(self, texts: pa.Array) -> None:
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        is_word = pc.not_equal(parts.flatten(), "")
        words = parts.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        word_counts = np.bincount(text_indices, minlength=len(texts))
        vocab = [
            *words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
            _END_TOKEN,
        ]
        self.hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, vocab), np.uint64, len(vocab)
        )
        self.codes = np.insert(
            words.indices.to_numpy(), word_counts.cumsum(), len(vocab) - 1
        )
        self.lengths = word_counts + 1

    def padded(self, ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each text with start tokens; return the ids and the non-padding positions."""
        pad_offsets = (order - 1) * np.arange(1, len(self.lengths) + 1)
        positions = np.arange(len(self.codes)) + np.repeat(pad_offsets, self.lengths)
        ids = narrow(ids)
        padded_ids = np.full(positions[-1] + 1, _START_ID, dtype=ids.dtype)
        padded_ids[positions] = ids[self.codes]
        return padded_ids, positions

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.lengths)[:-1])


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(_TokenBatch, text_slices(batch["text"], _BYTES_TO_COUNT)):
            counts = np.bincount(tokens.codes)
            yield pa.record_batch(
                {"hash": tokens.hashes.view(np.int64), "count": counts}
            )


def _store_vocabulary(words: DataFrame, model: KneserNeyModel) -> None:
    layout = model.vocabulary
    folder = _create_directory(model.part(words.sparkSession, "words"))

    def write_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, rows = key[0].as_py(), rows.drop_null()
        hashes = rows["hash"].to_numpy().view(np.uint64)
        counts = rows["count"].to_numpy()
        # Assign ids round-robin across shards, by descending word frequency within each shard.
        ids = np.empty_like(counts)
        ids[np.lexsort([hashes, -counts])] = np.arange(len(ids)) * layout.shards + shard
        hash_order = np.argsort(hashes)
        values = np.stack([_FIRST_WORD_ID + ids, counts])
        layout.write(folder, shard, hashes[hash_order], values[:, hash_order])
        return pa.table({"shard": [shard]})

    sharded_df = words.withColumn("shard", pmod("hash", lit(layout.shards)).cast("int"))
    shards = ngram_counts.group_by_shard(sharded_df, layout)
    shards.applyInArrow(write_shard, "shard long").write.format("noop").mode(
        "append"
    ).save()


def _store_ngrams(texts: DataFrame, model: KneserNeyModel) -> None:
    spark = texts.sparkSession
    words_dir = _SharedDirectory(model.part(spark, "words"))

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = words_dir.open(model.vocabulary)
        for batch in batches:
            for tokens in map(_TokenBatch, text_slices(batch["text"], _BYTES_TO_COUNT)):
                padded_ids, positions = tokens.padded(
                    vocab.find(tokens.hashes)[:, 0], model.order
                )
                word_ids = [
                    padded_ids[positions - lag] for lag in reversed(range(model.order))
                ]
                ones = np.ones(len(positions), dtype=bool)
                yield from ngram_counts.partition_ngram_counts(
                    word_ids, [ones], model.ngrams[-1]
                )

    blocks = texts.mapInArrow(count_ngrams, ngram_counts.BLOCK_SCHEMA)
    ngram_counts.store_all_orders(
        blocks, model.ngrams, _create_directory(model.part(spark, "ngrams"))
    )


def _create_directory(folder: Folder):
    filesystem, path = folder.in_arrow()
    filesystem.create_dir(path)
    return filesystem, path


def _with_discounts(spark: SparkSession, model: KneserNeyModel) -> KneserNeyModel:
    """Return the model with ``discounts`` and ``root`` set from each order's counts of counts."""
    ngrams_dir = _SharedDirectory(model.part(spark, "ngrams"))

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for index, layout in enumerate(model.ngrams):
                counts, num_ngrams = np.unique_counts(
                    ngrams_dir.open(layout).column(shard, 0)
                )
                indices = np.full_like(counts, index)
                yield pa.record_batch(
                    {"index": indices, "count": counts, "ngrams": num_ngrams}
                )

    histogram_df = (
        spark.range(model.ngrams[0].shards)
        .mapInArrow(build_histograms, "index long, count long, ngrams long")
        .groupBy("index", least("count", lit(5)))
        .agg(F.sum("ngrams"), F.sum(col("count") * col("ngrams")))
    )
    histograms, totals = np.zeros((2, model.order, 6), dtype=np.int64)
    for index, count, *sums in histogram_df.collect():
        histograms[index, count], totals[index, count] = sums
    root = np.array([0, totals[0].sum(), *histograms[0, 1:3], histograms[0, 3:].sum()])
    return replace(
        model,
        discounts=list(map(_estimate_discounts, histograms.tolist())),
        root=root.tolist(),
    )


def _estimate_discounts(ngrams: list[int]) -> list[float]:
    """Estimate Chen-Goodman discounts from counts of counts, falling back to fixed defaults."""
    if all(ngrams[1:5]):
        ratio = ngrams[1] / (ngrams[1] + 2 * ngrams[2])
        estimates = [n - (n + 1) * ratio * ngrams[n + 1] / ngrams[n] for n in (1, 2, 3)]
        if min(estimates) > 0:
            return [0.0, *estimates]
    return [0.0, 0.5, 1.0, 1.5]


def _score_texts(
    texts: pa.Array,
    model: KneserNeyModel,
    vocabulary: MappedHashMap,
    tables: list[MappedHashMap],
) -> pa.StructArray:
    tokens = _TokenBatch(texts)
    ids, counts = vocabulary.find(tokens.hashes).T
    padded_ids, positions = tokens.padded(ids, model.order)

    probability = np.full(len(positions), 1 / (model.distinct_tokens + 1))
    context = np.array([model.root])
    hashes = np.zeros(len(padded_ids), dtype=np.uint64)
    for table, discounts in zip(tables, np.array(model.discounts)):
        hashes = extend_hash(np.roll(hashes, 1), padded_ids)
        codes, unique_hashes = pd.factorize(hashes)
        count_fields = table.find(unique_hashes)
        count = count_fields[codes[positions], 0]
        total = context[:, 1]
        discounted = count - discounts[np.minimum(count, 3)]
        backoff_mass = context[:, 2:] @ discounts[1:]
        np.divide(
            discounted + backoff_mass * probability,
            total,
            out=probability,
            where=total > 0,
        )
        # The n-gram that ends just before a token is its context at the next order.
        context = count_fields.take(codes[positions - 1], axis=0)

    unigram_scores = np.log10(
        (counts + 0.5) / (model.tokens + 0.5 * (model.distinct_tokens + 1))
    )
    is_known = (counts > 0).astype(np.int64)
    per_token = (
        is_known[tokens.codes],
        unigram_scores[tokens.codes],
        np.log10(probability),
    )
    sums = [tokens.lengths, *map(tokens.sum_per_text, per_token)]
    return pa.StructArray.from_arrays(sums, names=list(_SCORE_COLUMN_TYPES))

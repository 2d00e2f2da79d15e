"""Score documents for toxicity with a recurrent network that reads all their overlapping windows of words.

A document is as toxic as its worst window, so one passage in a long text is not averaged away. Training follows
the same rule: a document's label teaches the window that scores highest at the time. Tasks read the labelled texts,
however long, and hand in just the top windows of each. The network learns from those, and the search is repeated.
"""

from __future__ import annotations

import string
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkin.llm import recurrent
from reelkin.llm.corpus import blockwise_udf, labelled_sample
from reelkin.llm.learning import Adam, sigmoid
from reelkin.llm.shingles import shingle_counts
from reelkin.llm.text_arrays import (
    Texts,
    count_pairs,
    factorize,
    offsets,
    concat_ranges,
    row_ranges,
    span_hashes,
)
from reelkin.scratch import materialize, scratch_scope
from reelkin.session import get_task_count

TOXICITY_THRESHOLD = 0.7

WINDOW_WORDS = 128
WINDOW_STRIDE = 96

# A word is spelled to the network as its first and last so many bytes, which survive inflection and compounding.
PREFIX_BYTES = (4, 5, 6, 7)
SUFFIX_BYTES = (4, 6)

_WINDOWS_PER_BATCH = 512
_EMBEDDING_TABLES = ("words", "characters")
_SLOTS = 1 + len(PREFIX_BYTES) + len(SUFFIX_BYTES)

# In place of a row of an embedding table: a unit that the table lacks, and a step past the end of a text.
_UNKNOWN, _PADDING = -1, -2

# As evidence about a word or n-gram, one training document counts for at most so many uses of it.
_USES_PER_DOCUMENT = 5

# Capitals are read as small letters, and punctuation as a blank.
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.punctuation).encode(),
    string.ascii_lowercase.encode() + b" " * len(string.punctuation),
)

# For each embedding table, an array of (distinct word, slot): the word itself, or each of its character n-grams.
TokenHashes = dict[str, np.ndarray]

# Gives a number per window, from inputs as (step, window, feature) and which steps are present.
_WindowScorer = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """How the network is fitted.

    It learns from at most ``max_rows`` labelled documents of any length, chosen by hash. Their ``top_windows`` are
    sought ``searches`` times, so the optimizer never holds more than ``max_rows * top_windows`` windows. Words and
    n-grams get an embedding if ``min_documents`` have them, the commonest first and ``max_units`` in all.

    The loss expects a share ``label_noise`` of toxic labels to have no ground in their text, and gives up on such
    documents instead of learning them by heart. In each step a share ``word_dropout`` of the words is treated as
    unknown, so that the network learns to judge by characters alone.
    """

    max_rows: int = 4000
    top_windows: int = 2
    searches: int = 3
    max_units: int = 500_000
    min_documents: int = 3
    embedding_size: int = 4
    hidden_size: int = 8
    epochs: float = 2.5
    min_steps: int = 90
    batch_documents: int = 32
    rate: float = 0.03
    embedding_rate: float = 0.001
    label_noise: float = 0.1
    word_dropout: float = 0.25
    seed: int = 0


def _normalize_texts(column: pa.Array) -> Texts:
    texts = Texts.of(column)
    return Texts(
        np.frombuffer(texts.data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        texts.bounds,
    )


class _TokenizedTexts:
    """Some texts as numbered words, the hashed ``units`` of each distinct word, and the windows to score."""

    def __init__(self, column: pa.Array) -> None:
        texts = _normalize_texts(column)
        data = texts.data
        self.words = words = texts.words()
        self.numbers, distinct = factorize(span_hashes(data, words.starts, words.ends))

        examples = np.empty(len(distinct), np.int64)
        examples[self.numbers] = np.arange(len(self.numbers))
        starts = words.starts[examples]
        ends = words.ends[examples]
        grams = [
            span_hashes(data, starts, np.minimum(starts + size, ends))
            for size in PREFIX_BYTES
        ]
        grams += [
            span_hashes(data, np.maximum(ends - size, starts), ends)
            for size in SUFFIX_BYTES
        ]
        self.units: TokenHashes = {
            "words": distinct.to_numpy()[:, None],
            "characters": np.column_stack(grams)
            + np.arange(len(grams), dtype=np.uint64),
        }

        beyond_first = (
            np.maximum(words.counts - WINDOW_WORDS + WINDOW_STRIDE - 1, 0)
            // WINDOW_STRIDE
        )
        self.window_counts = np.where(words.counts > 0, 1 + beyond_first, 0)
        self.window_bounds = offsets(self.window_counts)
        owners = np.repeat(np.arange(len(column)), self.window_counts)
        self._text_ends = words.bounds[owners + 1]
        # The last window is moved back to be as full as the others.
        steps_in = np.minimum(
            WINDOW_STRIDE * concat_ranges(0, self.window_counts),
            words.counts[owners] - WINDOW_WORDS,
        )
        self._window_starts = words.bounds[owners] + np.maximum(steps_in, 0)

    def windows(self, chosen: np.ndarray | slice) -> np.ndarray:
        """The word numbers of some windows as (step, window), with -1 past the end of a text."""
        positions = self._window_starts[chosen] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self._text_ends[chosen],
            self.numbers.take(positions, mode="clip"),
            -1,
        )

    def rated(self, inputs: np.ndarray, rate: _WindowScorer) -> np.ndarray:
        """The rating of every window, given the ``inputs`` of each distinct word."""
        ratings = np.empty(self.window_bounds[-1])
        for start in range(0, len(ratings), _WINDOWS_PER_BATCH):
            words = self.windows(chosen := slice(start, start + _WINDOWS_PER_BATCH))
            ratings[chosen] = rate(inputs.take(words, axis=0), words >= 0)
        return ratings


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the units that each embedding table knows, and the weights of those tables and the network."""

    known: dict[str, pa.Array]
    weights: recurrent.Weights

    def scores(self, column: pa.Array) -> pa.Array:
        """The probability of each text's most toxic window, or 0 without words."""
        reading = _TokenizedTexts(column)
        logits = reading.rated(self.embedded(self.rows_of(reading.units)), self.logits)
        scores = np.zeros(len(column))
        worded = reading.window_counts > 0
        scores[worded] = sigmoid(
            np.maximum.reduceat(logits, reading.window_bounds[:-1][worded])
        )
        return pa.array(scores)

    def logits(self, inputs: np.ndarray, present: np.ndarray) -> np.ndarray:
        """The network's verdict on each of some windows."""
        return recurrent.ForwardPass(self.weights, inputs, present).logits

    def rows_of(self, units: TokenHashes) -> TokenHashes:
        """Each unit's row in its table. Unknown units share the last one."""
        found = {
            table: pc.index_in(hashes.ravel(), self.known[table])
            for table, hashes in units.items()
        }
        return {
            table: rows.fill_null(_UNKNOWN).to_numpy().reshape(units[table].shape)
            for table, rows in found.items()
        }

    def embedded(self, rows: TokenHashes) -> np.ndarray:
        """Per word, its own embedding beside the greatest of its n-grams'. A last row of zeros is padding."""
        pooled = [
            self.weights[table].take(slots.T, axis=0).max(axis=0)
            for table, slots in rows.items()
        ]
        return np.pad(np.hstack(pooled), ((0, 1), (0, 0)))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the network to the 0 or 1 in ``toxic``, on the bounded sample that ``training`` describes.

    It sees nothing but texts, and each of those whole. Texts without words are passed over, and near copies with
    the same label count once. If that leaves no toxic example, every score is close to 0. It warns of that, and of
    a model that has failed to learn from the examples it had.
    """
    random = np.random.default_rng(training.seed)
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            _deduplicate_sample(
                labelled_sample(docs, labels, "toxic", training.max_rows)
            )
        )
        documents, toxic = sample.selectExpr("count(*)", "count_if(label = 1)").first()
        model = _init_model(
            _frequent_tokens(sample, training),
            toxic / max(documents, 1),
            training,
            random,
        )
        if not toxic:
            warnings.warn(
                f"none of {documents} usable labelled texts is toxic, so all texts will pass",
                stacklevel=2,
            )
            model.weights["output_bias"][:] = -30
            return model
        rates = dict.fromkeys(model.weights, training.rate) | dict.fromkeys(
            _EMBEDDING_TABLES, training.embedding_rate
        )
        steps = max(
            int(training.epochs * documents / training.batch_documents),
            training.min_steps,
        )
        optimizer = Adam(model.weights, rates)
        paces = np.minimum(1, 2 - 2 * np.arange(steps) / steps)
        for search, own_paces in enumerate(np.array_split(paces, training.searches)):
            examples = _Examples.found_in(
                sample,
                model,
                model.logits if search else _initial_window_scores,
                training.top_windows,
            )
            for pace in own_paces.tolist():
                optimizer.step(
                    _gradients(
                        model, examples.batch(training, random), training, random
                    ),
                    pace,
                )
        if (
            score_toxicity(sample.filter("label = 1"), model)
            .agg(F.max("predicted"))
            .first()[0]
            == 0
        ):
            warnings.warn(
                f"the model flags none of its {toxic} toxic examples; it needs more of them",
                stacklevel=2,
            )
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add the ``score`` of each ``text``, from 0 to 1, and ``predicted``: 1 from ``toxic_from`` on, else 0.

    Null texts and those without words score 0; of a long text every window is scored. Every row is returned,
    those with a null or repeated id too, and an empty table gives an empty one. Columns named like the two added
    ones are replaced, and all others pass through.
    """
    scored = docs.withColumn("score", blockwise_udf(model.scores, "double")("text"))
    return scored.withColumn("predicted", (F.col("score") >= toxic_from).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """The rows that :func:`score_toxicity` does not predict to be toxic, unchanged."""
    return docs.filter(blockwise_udf(model.scores, "double")("text") < toxic_from)


@dataclass(frozen=True)
class _Examples:
    """Documents' ``labels``, their ``counts`` of windows, and those as table rows by (window, step, slot)."""

    labels: np.ndarray
    counts: np.ndarray
    windows: np.ndarray

    @classmethod
    def found_in(
        cls, sample: DataFrame, model: ToxicityModel, rate: _WindowScorer, most: int
    ) -> _Examples:
        """The ``most`` windows of each document that rate highest. All others stay in the tasks."""
        top = blockwise_udf(
            partial(_top_windows, model=model, rate=rate, most=most), "binary"
        )("text").alias("windows")
        found = sample.select("doc_id", "label", top).toArrow().sort_by("doc_id")
        packed = Texts.of(found["windows"].combine_chunks())
        windows = packed.data.view(np.int32).reshape(-1, WINDOW_WORDS, _SLOTS)
        return cls(
            found["label"].to_numpy(),
            np.diff(packed.bounds) // windows[0].nbytes,
            windows,
        )

    def batch(self, training: TrainingConfig, random: np.random.Generator) -> _Examples:
        """Some documents at random, of which a quarter are toxic."""
        (clean, toxic), quarter = (
            np.flatnonzero(self.labels == n) for n in (0, 1)
        ), training.batch_documents // 4
        drawn = np.append(
            random.choice(toxic, quarter),
            random.choice(clean, 3 * quarter if len(clean) else 0),
        )
        windows = self.windows[
            concat_ranges(offsets(self.counts)[drawn], self.counts[drawn])
        ]
        return _Examples(self.labels[drawn], self.counts[drawn], windows)


def _top_windows(
    column: pa.Array, model: ToxicityModel, rate: _WindowScorer, most: int
) -> pa.Array:
    reading = _TokenizedTexts(column)
    rows = model.rows_of(reading.units)
    best = _top_k_per_group(
        reading.rated(model.embedded(rows), rate), reading.window_counts, most
    )
    slots = np.pad(
        np.hstack(list(rows.values())), ((0, 1), (0, 0)), constant_values=_PADDING
    )
    windows = slots.take(reading.windows(best).T.ravel(), axis=0)
    bounds = (
        offsets(np.minimum(reading.window_counts, most))
        * WINDOW_WORDS
        * slots[0].nbytes
    )
    return Texts(windows.ravel().view(np.uint8), bounds).to_arrow()


def _top_k_per_group(ratings: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` highest ratings are, in each of the runs that ``counts`` cut them into."""
    return np.lexsort((-ratings, np.repeat(np.arange(len(counts)), counts)))[
        concat_ranges(0, counts) < most
    ]


def _initial_window_scores(inputs: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Rates windows while the network is still random: by how far out the embeddings of their words start."""
    return (inputs**2).sum(axis=(0, 2), where=present[..., None])


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """The documents with words. Of those with the same label and the same two least shingles, the first."""

    def families(column: pa.Array) -> pa.Array:
        hashes, _, bounds = shingle_counts(
            _normalize_texts(column).to_arrow().view(pa.string()), 3
        )
        return pa.array(
            [hashes[start:end][:2].tobytes() for start, end in pairwise(bounds)],
            pa.binary(),
        )

    first = F.min_by(F.struct("doc_id", "text"), "doc_id").alias("first")
    named = sample.select(
        "*",
        F.explode(F.array(blockwise_udf(families, "binary")("text"))).alias("family"),
    )
    spread = named.filter("length(family) > 0").repartition(
        get_task_count(sample.sparkSession), "family"
    )
    return spread.groupBy("label", "family").agg(first).select("label", "first.*")


def _frequent_tokens(sample: DataFrame, training: TrainingConfig) -> pa.Table:
    """The ``unit`` hashes that get a row in a ``table``, with their ``uses`` and ``toxic_uses`` in the sample."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_ranges(batch["text"]):
                yield from _token_counts(
                    _TokenizedTexts(batch["text"][rows]),
                    batch["label"][rows].to_numpy(),
                )

    counts = sample.mapInArrow(
        count,
        "table tinyint, unit bigint, holders bigint, uses double, toxic_uses double",
    )
    totals = counts.groupBy("table", "unit").agg(
        *(F.sum(name).alias(name) for name in counts.columns[2:])
    )
    common = totals.filter(F.col("holders") >= training.min_documents).orderBy(
        F.desc("holders"), "table", "unit"
    )
    return (
        materialize(common.limit(training.max_units).drop("holders"))
        .toArrow()
        .sort_by("unit")
    )


def _token_counts(
    reading: _TokenizedTexts, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    documents, words, counts = count_pairs(reading.words.owners, reading.numbers)
    documents, words = (
        np.repeat(column, np.minimum(counts, _USES_PER_DOCUMENT))
        for column in (documents, words)
    )
    for table, hashes in enumerate(reading.units.values()):
        units, distinct = factorize(hashes.ravel().view(np.int64))
        units = units.reshape(hashes.shape)[words]
        holders, units, uses = count_pairs(
            np.repeat(documents, units.shape[1]), units.ravel()
        )
        uses = np.minimum(uses, _USES_PER_DOCUMENT)
        sums = [
            np.bincount(units, weights)
            for weights in (None, uses, uses * labels[holders])
        ]
        columns = [np.full(len(distinct), table, np.int8), distinct, *sums]
        yield pa.record_batch(
            columns, ["table", "unit", "holders", "uses", "toxic_uses"]
        )


def _init_model(
    units: pa.Table, usual: float, training: TrainingConfig, random: np.random.Generator
) -> ToxicityModel:
    """Random weights, except that a unit's embedding starts as far out as the labels surely tie it to toxicity.

    Without that start, a few hundred labels do not tell which of a document's words they are about.
    """
    known, size = {}, training.embedding_size
    weights = recurrent.init_weights(
        len(_EMBEDDING_TABLES) * size, training.hidden_size, random
    )
    at_twice_the_odds = 2 * usual / (1 + usual)
    for number, table in enumerate(_EMBEDDING_TABLES):
        own = units.filter(pc.equal(units["table"], number))
        known[table] = pa.array(own["unit"].to_numpy().view(np.uint64))
        evidence = (
            _wilson_lower_bound(own["toxic_uses"].to_numpy(), own["uses"].to_numpy())
            - at_twice_the_odds
        )
        weights[table] = 0.01 * random.standard_normal((len(own) + 1, size), np.float32)
        weights[table][:-1] += 3 * np.maximum(evidence, 0)[:, None]
    return ToxicityModel(known, weights)


def _wilson_lower_bound(
    hits: np.ndarray, trials: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """The lower end of the Wilson interval of a share, ``z`` standard errors wide."""
    return (hits + z * z / 2 - z * np.sqrt(hits * (1 - hits / trials) + z * z / 4)) / (
        trials + z * z
    )


def _gradients(
    model: ToxicityModel,
    batch: _Examples,
    training: TrainingConfig,
    random: np.random.Generator,
) -> recurrent.Weights:
    """The gradient of the documents' mean loss, which passes through the top window of each."""
    present = batch.windows[..., 0] != _PADDING
    words = np.where(present, present.cumsum().reshape(present.shape) - 1, -1).T
    rows = dict(zip(_EMBEDDING_TABLES, np.hsplit(batch.windows[present], [1])))
    forgotten = random.random(len(model.weights["words"])) < training.word_dropout
    rows["words"] = np.where(forgotten[rows["words"]], _UNKNOWN, rows["words"])
    inputs = model.embedded(rows)
    words = words[
        :,
        _top_k_per_group(
            model.logits(inputs.take(words, axis=0), words >= 0), batch.counts, 1
        ),
    ]

    top = recurrent.ForwardPass(
        model.weights, inputs.take(words, axis=0), words >= 0, learning=True
    )
    scores = sigmoid(top.logits)
    noise = training.label_noise
    labelled_toxic = noise + (1 - noise) * scores
    slopes = np.where(
        batch.labels == 1, (noise - 1) * scores * (1 - scores) / labelled_toxic, scores
    )
    gradients, of_steps = top.gradients(slopes / len(batch.labels))

    of_inputs = np.zeros_like(inputs)
    np.add.at(of_inputs, words, of_steps)
    for (table, slots), of_pooled in zip(
        rows.items(), np.hsplit(of_inputs[:-1], len(rows))
    ):
        greatest = np.take_along_axis(
            slots, model.weights[table][slots].argmax(axis=1), axis=1
        )
        gradients[table] = np.zeros_like(model.weights[table])
        np.add.at(gradients[table], (greatest, np.arange(greatest.shape[1])), of_pooled)
    return gradients

"""Document quality by co-training: one classifier reads the text, one its metadata.

Both are logistic regressions trained with numpy on a bounded sample of labelled documents.
Over several rounds each view scores all unlabelled documents on Spark and labels those of which
it is most sure; only these join the training rows of the other view.  Copies count once.  At the end each view's log odds are
calibrated on labelled documents that were kept out of training, and a last regression
over these weighs the two calibrated views against each other.

The text view has shares of kinds of characters, measures of repetition, and hashed shares of
the runs that aren't words.  The metadata view has hashed source and language, the length, and
the number of lines.

Null texts count as empty, null metadata as a value of its own.  Null labels are left out.
If the labels hold one class only, or none, all documents get the share of good labels
(0.5 without labels).
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.llm.batches import blocks, stored, strings

# Labelled documents that training uses at most.
LABELLED_ROWS = 4000
# One labelled document in this many is kept out of training, to calibrate both views.
CALIBRATION_PART = 5
# With fewer documents of a class among those, all are trained on and calibrated with.
LEAST_CALIBRATION = 10
ROUNDS = 5
# Documents of each class that a view labels for the other one in a round.
NEW_LABELS = 100
# Log odds from which a view is sure of a label.
SURE_FROM = 1.0
GOOD_FROM = 0.5
HASHED = 64
TEXT_WIDTH, METADATA_WIDTH = 10 + HASHED, 2 + 2 * HASHED

_PART = re.compile(r"(\w+)|[^\w\s]+")


def text_view(text: str) -> np.ndarray:
    size = max(len(text), 1)
    runs = Counter(match[0] for match in _PART.finditer(text))
    words = {run: n for run, n in runs.items() if run[0].isalnum() or run[0] == "_"}
    n_runs, n_words = max(runs.total(), 1), max(sum(words.values()), 1)
    lines = [line for line in text.split("\n") if line.strip()]
    result = np.zeros(TEXT_WIDTH)
    result[:10] = [
        np.log1p(n_words) / 10,
        len(words) / n_words,
        max(words.values(), default=0) / n_words,
        sum(len(word) * n for word, n in words.items()) / n_words / 10,
        sum(n for word, n in words.items() if word.isupper() and len(word) > 1) / n_words,
        sum(n for word, n in words.items() if word.isdigit()) / n_words,
        (n_runs - n_words) / n_runs,
        text.count(" ") / size,
        len(set(lines)) / max(len(lines), 1),
        len(lines) * 20 / n_words if n_words > 20 else 1.0,
    ]
    for run, n in runs.items():
        if run not in words:
            result[10 + zlib.crc32(run.encode("utf-8", "surrogatepass")) % HASHED] += n / n_runs
    return result


def metadata_view(source: str | None, lang: str | None, text: str) -> np.ndarray:
    result = np.zeros(METADATA_WIDTH)
    result[0], result[1] = np.log1p(len(text)) / 10, np.log1p(text.count("\n")) / 5
    for place, value in enumerate((source, lang)):
        result[2 + place * HASHED + zlib.crc32(repr(value).encode()) % HASHED] = 1
    return result


def regression(inputs: np.ndarray, labels: np.ndarray, pull: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, the last for the constant, by Newton's method."""
    inputs = np.hstack([inputs, np.ones((len(inputs), 1))])
    weights = np.zeros(inputs.shape[1])
    ridge = np.diag([*[pull] * (len(weights) - 1), 1e-6])
    for _ in range(25):
        share = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        step = np.linalg.solve((inputs * (share * (1 - share) + 1e-9)[:, None]).T @ inputs + ridge, inputs.T @ (share - labels) + ridge @ weights)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def odds(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


@dataclass
class Model:
    """Weights of both calibrated views, and of the regression over their log odds."""

    text: np.ndarray
    metadata: np.ndarray
    both: np.ndarray

    def score(self, text: np.ndarray, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of both views, and the combined score."""
        one, other = odds(text, self.text), odds(metadata, self.metadata)
        return one, other, 1 / (1 + np.exp(-np.clip(odds(np.stack([one, other], axis=1), self.both), -50, 50)))


def co_train(views: tuple[np.ndarray, np.ndarray], labels: np.ndarray, most_sure: Callable[[int, np.ndarray, set[bytes]], dict[bytes, int]], rounds: int = ROUNDS) -> Model:
    """Train on labelled rows of both views.

    ``most_sure`` takes the number of a view, its weights and packed rows to leave out, and returns
    packed unlabelled rows with the labels that the view gives them.
    """
    if not len(labels) or labels.min() == labels.max():
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-6, 1 - 1e-6))
        return Model(np.zeros(TEXT_WIDTH + 1), np.zeros(METADATA_WIDTH + 1), np.array([0, 0, np.log(share / (1 - share))]))
    kept = np.arange(len(labels)) % CALIBRATION_PART == 0
    if min((labels[kept] == label).sum() for label in (0, 1)) < LEAST_CALIBRATION:
        kept[:] = False
    inputs, own, taken = [view[~kept] for view in views], [labels[~kept], labels[~kept]], [set(), set()]  # what each view takes for true
    for _ in range(rounds):
        for view, other in ((0, 1), (1, 0)):
            found = most_sure(view, regression(inputs[view], own[view]), taken[other])
            taken[other].update(found)
            inputs[other] = np.vstack([inputs[other], unpacked(list(found))[other]])
            own[other] = np.concatenate([own[other], np.array(list(found.values()), np.int64)])
    weights = [regression(rows, taught) for rows, taught in zip(inputs, own, strict=True)]
    judged = kept if kept.any() else ~kept
    for at, view in enumerate(views):  # each view's log odds are set right on rows that it never saw
        slope, shift = regression(odds(view[judged], weights[at])[:, None], labels[judged], pull=0.1)
        weights[at] = slope * weights[at]
        weights[at][-1] += shift
    calibrated = np.stack([odds(view[judged], w) for view, w in zip(views, weights, strict=True)], axis=1)
    return Model(*weights, regression(calibrated, labels[judged], pull=0.1))


def unpacked(rows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Both views of packed rows."""
    both = np.frombuffer(b"".join(rows), "<f4").reshape(-1, TEXT_WIDTH + METADATA_WIDTH)
    return both[:, :TEXT_WIDTH], both[:, TEXT_WIDTH:]


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = strings(batch.column("text"))
    metadata = zip(batch.column("source").to_pylist(), batch.column("lang").to_pylist(), texts, strict=True)
    return np.stack([text_view(text) for text in texts]), np.stack([metadata_view(*row) for row in metadata])


def _packed_views(documents: DataFrame) -> DataFrame:
    """doc_id and both views of every document, packed as four-byte numbers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            both = np.hstack(_views(batch)).astype("<f4")
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "views": pa.array([row.tobytes() for row in both], pa.binary())})

    return documents.select("doc_id", "text", "source", "lang").mapInArrow(pack, "doc_id long, views binary")


def surest(unlabelled: DataFrame, view: int, weights: np.ndarray, taken: set[bytes], count: int = NEW_LABELS) -> dict[bytes, int]:
    """Of all different rows but the ``taken`` ones, the ``count`` surest of each class with their labels."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[dict[bytes, float]] = [{}, {}]
        for batch in batches:
            rows = batch.column("views").to_pylist()
            if not rows:
                continue
            found = np.round(odds(unpacked(rows)[view], weights), 6)  # copies must not differ by the order of sums
            for label, sure in enumerate((-found, found)):
                own = kept[label]
                places = np.flatnonzero(sure >= (min(own.values()) if len(own) == count else SURE_FROM))
                new: dict[bytes, float] = {}
                for at in places[np.argsort(-sure[places])]:
                    if len(new) >= count and sure[at] < least:
                        break
                    if rows[at] not in taken:
                        new[rows[at]] = least = float(sure[at])
                kept[label] = dict(heapq.nlargest(count, (own | new).items(), key=lambda item: item[::-1]))
        signed = [(row, sure if label else -sure) for label, own in enumerate(kept) for row, sure in own.items()]
        yield pa.RecordBatch.from_arrays([pa.array([row for row, _ in signed], pa.binary()), pa.array([sure for _, sure in signed], pa.float64())], ["views", "odds"])

    # Each task passes on its own surest rows only, and copies from several tasks become one.
    found = unlabelled.mapInArrow(best, "views binary, odds double").groupBy("views").agg(F.max("odds").alias("odds"))
    ends = found.orderBy("odds", "views").limit(count).union(found.orderBy(F.desc("odds"), "views").limit(count)).toArrow()
    return dict(sorted((row, int(sure > 0)) for row, sure in zip(ends["views"].to_pylist(), ends["odds"].to_pylist(), strict=True)))


def fit(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Model:
    """Train on a bounded sample of labels, in the order of a hash of the ids, and all unlabelled documents; ``labels`` has doc_id and quality (0 or 1)."""
    chosen = labels.filter("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
    chosen = chosen.groupBy("doc_id").agg(F.min("label").alias("label"))  # of labels that contradict each other, the lower one counts
    taught = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    sample = _packed_views(documents.join(taught.select("doc_id"), "doc_id", "left_semi")).join(taught, "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("views", "ascending")])
    known = sample["label"].to_numpy().astype(np.int64)
    unlabelled = None

    def most_sure(view: int, weights: np.ndarray, taken: set[bytes]) -> dict[bytes, int]:
        nonlocal unlabelled
        if unlabelled is None:  # stored, since every round reads them
            unlabelled = stored(_packed_views(documents).join(chosen.select("doc_id"), "doc_id", "left_anti").select("views"), "unlabelled-views")
        return surest(unlabelled, view, weights, taken)

    return co_train(unpacked(sample["views"].to_pylist()), known, most_sure)


def quality_scores(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, log odds of both views, the combined score (0 to 1) and whether it counts as good, for every document."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            text, metadata, both = sent.value.score(*_views(batch))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_odds": text, "metadata_odds": metadata, "score": both})

    scored = documents.select("doc_id", "text", "source", "lang").mapInArrow(score, "doc_id long, text_odds double, metadata_odds double, score double")
    return scored.withColumn("good", F.col("score") >= GOOD_FROM)

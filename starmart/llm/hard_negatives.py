"""Hard negatives for contrastive training, found through rotated one-bit codes.

A hard negative of an anchor and one of its positives is a vector of another label
that scores nearly as high as the positive, but safely below it. All vectors are
turned by one random rotation and stored with a one-bit code: the sign of each
turned component. The code stands for a unit vector, and the length of the vector
along it (its alignment) is stored beside it. The score of an anchor and a vector is
then an estimate from population counts plus the product of two parts that lie across
the code, which the Cauchy-Schwarz inequality bounds. Only vectors whose interval
reaches into the wanted scores are scored in whole numbers, so results are exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.workspace import area

SCALE = 256
SEED = 42
# Bits to which an anchor's turned components are rounded before bits are counted.
PLANES = 4
# Anchors that are sent to all tasks at once, and pairs that a task looks at at once.
ANCHORS_AT_ONCE = 1 << 14
PAIRS_AT_ONCE = 1 << 20
# Whole numbers up to this are exact in double precision.
MOST_EXACT = 2.0 ** 53

_CODED = "id bigint, label bigint, whole binary, code binary, along double, across double, size double"
_FOUND = "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint"


def rotation(components: int) -> np.ndarray:
    """A random rotation, the same for equal numbers of components."""
    return np.linalg.qr(np.random.default_rng(SEED).standard_normal((components, components)))[0]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, :bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


@dataclass
class Coded:
    """Vectors in whole numbers (``whole``), with their codes, their lengths along and across these, and in all."""

    ids: np.ndarray
    labels: np.ndarray
    whole: np.ndarray
    code: np.ndarray
    along: np.ndarray
    across: np.ndarray
    size: np.ndarray

    @classmethod
    def from_vectors(cls, ids, labels, whole: np.ndarray, turn: np.ndarray) -> Coded:
        turned = whole @ turn
        size = np.sqrt((whole ** 2).sum(1))
        along = np.abs(turned).sum(1) / np.sqrt(whole.shape[1])
        return cls(np.asarray(ids), np.asarray(labels), whole, _packed(turned > 0), along,
                   np.sqrt(np.maximum(size ** 2 - along ** 2, 0)), size)

    @classmethod
    def from_rows(cls, rows: pd.DataFrame) -> Coded:
        def table(column, kind):
            return np.frombuffer(b"".join(rows[column]), kind).reshape(len(rows), -1)
        return cls(rows.id.to_numpy(), rows.label.to_numpy(), table("whole", np.int32).astype(float),
                   table("code", np.uint64), *(rows[c].to_numpy() for c in ("along", "across", "size")))

    def to_rows(self) -> pd.DataFrame:
        return pd.DataFrame({
            "id": self.ids, "label": self.labels, "whole": [v.tobytes() for v in self.whole.astype(np.int32)],
            "code": [c.tobytes() for c in self.code], "along": self.along, "across": self.across, "size": self.size})

    def take(self, rows) -> Coded:
        return Coded(*(getattr(self, f)[rows] for f in self.__dataclass_fields__))


@dataclass
class Anchors:
    """Anchors as bit planes: a turned component is about ``low`` plus ``step`` times its planes' number."""

    vectors: Coded
    low: np.ndarray
    step: np.ndarray
    planes: list[np.ndarray]
    total: np.ndarray
    error: np.ndarray

    @classmethod
    def from_coded(cls, vectors: Coded, turn: np.ndarray) -> Anchors:
        turned = vectors.whole @ turn
        low = turned.min(1)
        step = np.maximum((turned.max(1) - low) / (2 ** PLANES - 1), 1e-9)
        levels = np.rint((turned - low[:, None]) / step[:, None]).astype(np.int64)
        rounded = low[:, None] + step[:, None] * levels
        planes = [_packed(levels >> p & 1 == 1) for p in range(PLANES)]
        return cls(vectors, low, step, planes, rounded.sum(1), np.sqrt(((turned - rounded) ** 2).sum(1)))

    def intervals(self, rows: Coded) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each row can have with each anchor."""
        def ones(words):
            return reduce(np.add, (np.bitwise_count(rows.code[:, None, w] & words[None, :, w]).astype(np.int32)
                                   for w in range(words.shape[1])))
        level = reduce(np.add, (ones(plane) << p for p, plane in enumerate(self.planes)))
        set_bits = np.bitwise_count(rows.code).sum(1, dtype=np.int32)[:, None]
        with_code = (2 * (self.low * set_bits + self.step * level) - self.total) / np.sqrt(rows.whole.shape[1])
        least_along = np.maximum(np.abs(with_code) - self.error, 0)
        anchor_across = np.sqrt(np.maximum(self.vectors.size ** 2 - least_along ** 2, 0))
        # The last term covers rounding.
        reach = (rows.along[:, None] * self.error + rows.across[:, None] * anchor_across
                 + 1e-7 * (1 + rows.size[:, None] * self.vectors.size))
        middle = rows.along[:, None] * with_code
        return middle - reach, middle + reach


@dataclass
class Wanted:
    """What is looked for: for each entry the ``most`` best rows scoring ``least`` to ``greatest`` with an anchor.

    Entries are sorted by ``anchor``, the anchor's place. Rows have the anchor's label if ``same_label``, else another.
    """

    anchor: np.ndarray
    least: np.ndarray
    greatest: np.ndarray
    most: int
    same_label: bool


def best_rows(batches: Iterator[pd.DataFrame], anchors: Anchors, wanted: Wanted
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best rows of all ``batches``: (entry of ``wanted``, score, id), the highest score and then the least id first."""
    best = np.zeros((3, 0), np.int64)
    least = wanted.least.astype(float)
    first = np.searchsorted(wanted.anchor, np.arange(len(anchors.low)))
    greatest = np.maximum.reduceat(wanted.greatest, first)
    most_rows = max(1, PAIRS_AT_ONCE // len(wanted.anchor))
    # The first rows are few, as all of them may be among the best so far.
    at_once = min(16, most_rows)
    for batch in batches:
        start = 0
        while start < len(batch):
            rows = Coded.from_rows(batch.iloc[start:start + at_once])
            start, at_once = start + at_once, min(2 * at_once, most_rows)
            low, high = anchors.intervals(rows)
            matches = (rows.labels[:, None] == anchors.vectors.labels) == wanted.same_label
            matches &= rows.ids[:, None] != anchors.vectors.ids
            open_ = matches & (high >= np.minimum.reduceat(least, first)) & (low <= greatest)
            some = open_.any(1)
            scores = np.where(open_[some], rows.whole[some] @ anchors.vectors.whole.T, np.nan)[:, wanted.anchor]
            row, entry = np.nonzero((scores >= least) & (scores <= wanted.greatest))
            new = np.stack([entry, scores[row, entry].astype(np.int64), rows.ids[some][row]])
            best = np.concatenate([best, new], axis=1)
            best = best[:, np.lexsort((best[2], -best[1], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            last = best[:, place == wanted.most - 1]
            least[last[0]] = last[1]
            best = best[:, place < wanted.most]
    return best[0], best[1], best[2]


def _code_vectors(vectors: DataFrame, components: int) -> DataFrame:
    """Every vector with its code. Shorter vectors are filled up with zeros."""
    turn = vectors.sparkSession.sparkContext.broadcast(rotation(components))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = np.zeros((len(batch), components))
            for i, vector in enumerate(batch.vector):
                whole[i, :len(vector)] = vector
            if (whole ** 2).sum(1).max(initial=0) > MOST_EXACT or np.abs(whole).max(initial=0) >= 2 ** 31:
                raise ValueError("a vector is too long for exact scores; use a smaller scale")
            yield Coded.from_vectors(batch.id, batch.label, whole, turn.value).to_rows()

    return vectors.mapInPandas(coded, _CODED)


def _search(coded: DataFrame, anchors: Anchors, wanted: Wanted, names: pd.DataFrame) -> DataFrame:
    """Best rows of the whole table for each entry of ``wanted``, which ``names`` names, with their ``rank``."""
    sent = coded.sparkSession.sparkContext.broadcast((anchors, wanted, names))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors, wanted, names = sent.value
        entry, score, row_id = best_rows(batches, anchors, wanted)
        yield names.iloc[entry].assign(id=row_id, score=score)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return coded.mapInPandas(search, _FOUND).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= wanted.most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", label_column: str = "label",
                        vector_column: str = "embedding", positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95, scale: int = SCALE,
                        anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Hard negatives of the rows where ``is_anchor`` holds, searched for among all rows.

    Scores are inner products of components times ``scale``, rounded down. An anchor's positives are
    the ``positives`` best other rows of its label. For each, the ``negatives`` best rows of another label
    that reach ``least_percent`` to ``most_percent`` of its score are returned, ties by the smaller id:
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    A positive with a negative score has none.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no part.
    Of rows that share an id only the one with the least label and vector does. Shorter vectors count as
    filled up with zeros. An empty table, or one without anchors, gives an empty result; further columns
    are ignored. Vectors too long for exact scores (about 370,000 after rounding at a ``scale`` of 256)
    raise an error.
    """
    spark = vectors.sparkSession
    folder = area(spark, "hard_negatives", uuid.uuid4().hex)
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & finite)
    row = F.struct(F.col(label_column).cast("bigint").alias("label"),
                   F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
                   is_anchor.alias("is_anchor"))
    usable.groupBy(F.col(id_column).cast("bigint").alias("id")).agg(F.min(row).alias("row")) \
        .select("id", "row.*").write.parquet(f"{folder}/vectors")
    usable = spark.read.parquet(f"{folder}/vectors")
    components, anchor_count = usable.agg(F.max(F.size("vector")), F.count_if("is_anchor")).first()
    _code_vectors(usable.select("id", "label", "vector"), max(components or 1, 1)).write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes")

    turn = rotation(max(components or 1, 1))
    blocks = -(-anchor_count // anchors_at_once)
    chosen = coded.join(usable.where("is_anchor").select("id"), "id", "left_semi")
    results = []
    for block in range(blocks):
        # A block is about anchors_at_once rows, however many anchors there are.
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        if part.empty:
            continue
        anchors = Anchors.from_coded(Coded.from_rows(part), turn)
        count = len(part)
        every = Wanted(np.arange(count), np.full(count, -np.inf), np.full(count, np.inf), positives, True)
        names = pd.DataFrame({"anchor_id": part.id, "positive_id": part.id, "positive_score": 0})
        found = _search(coded, anchors, every, names).toPandas()
        found = found.assign(place=pd.Series(np.arange(count), part.id).loc[found.anchor_id].to_numpy())
        found = found[found.score >= 0].sort_values(["place", "rank"])
        if found.empty:
            continue
        # Only anchors with a positive are sent on.
        places, place = np.unique(found.place, return_inverse=True)
        kept = Anchors.from_coded(anchors.vectors.take(places), turn)
        score = found.score.to_numpy()
        near = Wanted(place, -(-score * least_percent // 100), score * most_percent // 100, negatives, False)
        names = pd.DataFrame({"anchor_id": found.anchor_id, "positive_id": found.id, "positive_score": found.score})
        path = f"{folder}/found/{block}"
        _search(coded, kept, near, names).write.parquet(path)
        results.append(path)
    schema = _FOUND + ", rank int"
    found = spark.read.schema(schema).parquet(*results) if results else spark.createDataFrame([], schema)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))

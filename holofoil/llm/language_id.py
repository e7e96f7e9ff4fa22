"""Language identification by cross-parsing.

For each language a suffix automaton holds every substring of some labelled
text.  A new text is cut greedily into the longest phrases that occur there; the
language whose text needs the fewest phrases, weighed by the cost of naming one,
describes it best and wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from holofoil.llm.common import releasing, small_batches

UNKNOWN = "und"
# Codes of bytes: nothing (after a text's end), a run of non-letters, a byte that no learned text has.
END, GAP, OTHER = 0, 1, 2
# Texts are parsed in stretches of this many bytes, many at a time; a stretch starts a new phrase.
STRETCH = 512
# A learned text above its share of the budget is represented by this many stretches from all over it.
EXCERPTS = 8
_NEW_PHRASE = 1 << 30


def suffix_automaton(codes: np.ndarray, symbols: int) -> np.ndarray:
    """Transitions (state, code) -> state, -1 where no substring goes on; state 0 is the empty one."""
    follow = np.full((2 * len(codes) + 1, symbols), -1, np.int32)
    link, longest, size, last = [-1], [0], 1, 0
    for code in codes.tolist():
        new, size = size, size + 1
        longest.append(longest[last] + 1)
        link.append(0)
        state = last
        while state != -1 and follow[state, code] == -1:
            follow[state, code] = new
            state = link[state]
        if state != -1:
            target = int(follow[state, code])
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                copy, size = size, size + 1
                follow[copy] = follow[target]
                longest.append(longest[state] + 1)
                link.append(link[target])
                while state != -1 and follow[state, code] == target:
                    follow[state, code] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    return follow[:size]


def _parser(codes: np.ndarray, symbols: int) -> np.ndarray:
    """A flat table that walks the automaton and restarts it, marked by a high bit, where a phrase ends."""
    follow = suffix_automaton(codes, symbols)
    restart = np.maximum(follow[0], 0) * symbols | _NEW_PHRASE
    table = np.where(follow >= 0, follow * symbols, restart)
    table[:, END] = np.arange(len(follow)) * symbols
    return table.ravel().astype(np.int32)


def shares(sizes: list[int], budget: int) -> list[int]:
    """How much each text may use so that together they use up to ``budget``: what short ones leave goes to longer ones."""
    given, left = [0] * len(sizes), budget
    order = sorted(range(len(sizes)), key=sizes.__getitem__)
    for done, i in enumerate(order):
        given[i] = min(sizes[i], left // (len(sizes) - done))
        left -= given[i]
    return given


def excerpt(codes: np.ndarray, size: int) -> np.ndarray:
    """``size`` codes of a text: all of it, or evenly spaced stretches with gaps between them."""
    if len(codes) <= size:
        return codes
    length = size // EXCERPTS - 1
    if length < 1:
        return codes[:size]
    starts = np.linspace(0, len(codes) - length, EXCERPTS).astype(int)
    return np.concatenate([np.append(codes[s:s + length], np.uint8(GAP)) for s in starts])


_LETTER = np.zeros(0x110000, bool)


def _is_letter() -> np.ndarray:
    if not _LETTER.any():
        _LETTER[[i for i in range(0x110000) if chr(i).isalpha()]] = True
    return _LETTER


def letter_bytes(text: str) -> tuple[np.ndarray, int]:
    """UTF-8 bytes of the lower-cased text with one blank for each run of non-letters, and its number of letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[points]
    kept = np.where(letter, points, 32)[letter | np.append(True, letter[:-1])[:len(letter)]]
    return np.frombuffer(kept.astype("<u4").tobytes().decode("utf-32-le").encode(), np.uint8), int(letter.sum())


class LanguageModel:
    """Parsers for each language, and the codes of bytes that they share."""

    def __init__(self, codes: np.ndarray, names: list[str], parsers: list[np.ndarray], cost: list[float]):
        self.codes, self.names, self.parsers, self.cost = codes, names, parsers, cost

    @classmethod
    def learn(cls, samples: dict[str, list[str]], budget: int) -> LanguageModel:
        """A model of each language from ``budget`` bytes of its texts, shared among all of them."""
        read = {name: [letter_bytes(t)[0] for t in texts] for name, texts in sorted(samples.items())}
        seen = np.unique(np.concatenate([t for texts in read.values() for t in texts] or [np.zeros(0, np.uint8)]))
        seen = seen[seen != 32]
        table = np.full(256, OTHER, np.uint8)
        table[seen] = np.arange(OTHER + 1, OTHER + 1 + len(seen))
        table[32] = GAP
        model = cls(table, [], [], [])
        for name, texts in read.items():
            parts = zip(texts, shares([len(t) for t in texts], budget), strict=True)
            known = np.concatenate([np.append(excerpt(table[t], n), np.uint8(GAP)) for t, n in parts])
            if (known > GAP).any():
                model.names.append(name)
                model.parsers.append(_parser(known, OTHER + 1 + len(seen)))
                model.cost.append(float(np.log2(len(known) + 1)))
        return model

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """How many phrases each encoded text takes in each language."""
        pieces = [-(-len(t) // STRETCH) for t in texts]
        grid = np.zeros(sum(pieces) * STRETCH, np.uint8)
        start = 0
        for text, n in zip(texts, pieces, strict=True):
            grid[start:start + len(text)] = text
            start += n * STRETCH
        steps = np.ascontiguousarray(grid.reshape(-1, STRETCH).T)
        owner = np.repeat(np.arange(len(texts)), pieces)
        counts = np.zeros((len(texts), len(self.parsers)))
        for column, parser in enumerate(self.parsers):
            state, ended = np.zeros(steps.shape[1], np.int32), np.ones(steps.shape[1], np.int32)
            for codes in steps:
                state = parser[state + codes]
                ended += state >> 30
                state &= _NEW_PHRASE - 1
            counts[:, column] = np.bincount(owner, ended, minlength=len(texts))
        return counts

    def predict(self, texts: list[str]) -> tuple[list[str], list[float], list[float]]:
        """Best language, its weight among all, and the letters that one of its phrases covers on average."""
        if not self.parsers or not len(texts):
            return [UNKNOWN] * len(texts), [0.0] * len(texts), [0.0] * len(texts)
        read = [letter_bytes(t) for t in texts]
        encoded, letters = [self.codes[data] for data, _ in read], np.array([n for _, n in read])
        counts = self.phrases(encoded)
        bits = counts * np.array(self.cost)
        best = bits.argmin(axis=1)
        rows = np.arange(len(texts))
        weight = 1 / np.exp2(np.maximum(bits[rows, best][:, None] - bits, -1000)).sum(axis=1)
        reach = letters / np.maximum(counts[rows, best], 1)
        names = [self.names[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
        return names, np.where(letters > 0, weight, 0.0).tolist(), reach.tolist()


def learn_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang",
                    texts: int = 64, budget: int = 24_000) -> LanguageModel:
    """Learn from up to ``texts`` documents of each language, ``budget`` bytes in all.

    This bounded sample is drawn by a hash of id and text, so repeated rows count once and
    the id may be missing.  A language with few or short texts still uses the whole budget
    if it has as much.  Long texts are cut to stretches on the executors before they are
    collected.  Rows without text or label teach nothing.
    """
    rows = docs.select(F.col(label_column).alias("lang"), F.col(text_column).alias("text"),
                       F.xxhash64(id_column, text_column).alias("key")).filter("lang IS NOT NULL AND text IS NOT NULL")
    order = Window.partitionBy("lang").orderBy("key")
    # Ranks by aggregation first: rows that are the same in every column must not fill the sample.
    picked = (rows.groupBy("lang", "key").agg(F.lit(1)).select("lang", "key")
              .withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= texts))
    chosen = [r["key"] for r in picked.select("key").collect()]
    if not chosen:
        return LanguageModel.learn({}, budget)
    size, length = F.length("text"), budget // EXCERPTS
    parts = [F.substring("text", (1 + (size - length) * i / (EXCERPTS - 1)).cast("int"), F.lit(length)) for i in range(EXCERPTS)]
    short = F.when(size <= budget, F.col("text")).otherwise(F.concat_ws("\n", *parts))
    samples: dict[str, list[str]] = {}
    found = rows.filter(F.col("key").isin(chosen)).groupBy("lang", "key").agg(F.min(short).alias("text"))
    for row in found.orderBy("lang", "key").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return LanguageModel.learn(samples, budget)


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``phrase_letters`` to every row.

    A null text, or one without any letter, gets ``und`` and score 0.  Whole
    texts are parsed, however long.  ``phrase_letters`` is the mean number of
    letters in a phrase: about one for a script or language not learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    added = [("lang_pred", pa.string()), ("score", pa.float64()), ("phrase_letters", pa.float64())]
    kept = [c for c in docs.columns if c not in dict(added)]
    position = kept.index(text_column)

    def run(batches):
        known = LanguageModel(**shared.value)
        # Parsing takes several times the memory of its texts, and a worker keeps what it once took.
        for batch in small_batches(batches, text_column, 2_000_000):
            found = known.predict(pc.fill_null(batch.column(position), "").to_pylist())
            columns = [pa.array(values, kind) for values, (_, kind) in zip(found, added, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*kept, *dict(added)])

    rows = docs.drop(*dict(added))
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("phrase_letters", DoubleType())])
    return rows.mapInArrow(releasing(run), schema)


def in_fold(column: str, folds: int, fold: int) -> Column:
    """Whether the crc32 of the value as text falls into one of ``folds`` folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold

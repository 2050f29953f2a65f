"""Text scores from a broadcast log-frequency Bloom filter of n-gram counts, smoothed with exact word counts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.letters import column, letters
from mercato.llm.storage import Workspace, id_and_text
from mercato.llm.words import blocks, mix

# The token after the last word of every text.
END = np.uint64(0x5851F42D4C957F2D)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
PROBES = 4
# Bytes per entry; with four probes about 2 % of the questions get a wrong yes.
ENTRY_BYTES = 1
MOST_LEVELS = 40
# Text in one block, and filter that workers hold at a time.
BLOCK_BYTES, PASS_BYTES = 8 << 20, 256 << 20
# N-grams that a filter takes at a time, so that the work stays in the processor's cache.
STEP = 1 << 16
# Beside its group, these bytes of a hash name an n-gram: groups have a few million, so equal ones are rarer than wrong answers.
NAME_BYTES = 5
# Sources of the stored rows that answer no block: filter segments, and the levels of words, bigrams and trigrams.
SEGMENT, LEVELS = -4, (-1, -2, -3)


def level(counts: np.ndarray) -> np.ndarray:
    """The power of two that a count is rounded down to."""
    return np.frexp(counts)[1] - 1


class CountFilter:
    """A Bloom filter that holds an n-gram once for each power of two up to its count.

    Its size follows from the entries it has to hold, so no n-gram is left out.
    """

    def __init__(self, packed: bytes | np.ndarray):
        self.packed = np.frombuffer(packed, np.uint8)
        self.size = 8 * len(self.packed)

    @classmethod
    def build(cls, grams: np.ndarray, counts: np.ndarray, entry_bytes: int = ENTRY_BYTES) -> CountFilter:
        levels = level(counts)
        new = cls(np.zeros(entry_bytes * int((levels + 1).sum()), np.uint8))
        bits = np.zeros(new.size, bool)
        for at in range(int(levels.max(initial=-1)) + 1):
            if at:
                grams, levels = grams[levels >= at], levels[levels >= at]
            for first in range(0, len(grams), STEP):
                for bit in new._places(grams[first:first + STEP], at):
                    bits[bit] = True
        new.packed = np.packbits(bits, bitorder="little")
        return new

    def _places(self, grams: np.ndarray, at: int) -> Iterator[np.ndarray]:
        spread = mix(grams ^ mix(np.array([at + 1], np.uint64)))
        for probe in range(PROBES):
            yield (spread + np.uint64(probe) * (spread >> np.uint64(32) | np.uint64(1))) % np.uint64(self.size)

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """How many powers of two, from 1 on, pass the membership test before one fails; 0 for an unknown n-gram."""
        if len(grams) > STEP:
            return np.concatenate([self.levels(grams[first:first + STEP]) for first in range(0, len(grams), STEP)])
        out = np.zeros(len(grams), np.uint8)
        at = np.arange(len(grams) if self.size else 0)
        for power in range(MOST_LEVELS):
            found = np.ones(len(at), bool)
            for bit in self._places(grams[at], power) if len(at) else ():
                found &= self.packed[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
            at = at[found]
            if not len(at):
                break
            out[at] = power + 1
        return out


class Model(NamedTuple):
    """What the whole corpus tells about n-grams, apart from the counts of single ones."""

    tokens: int
    distinct: int
    priors: tuple[float, float]     # of bigrams and trigrams: occurrences that the shorter history counts for
    lost: tuple[float, float]       # shares of their occurrences that rounding down loses
    usual: np.ndarray               # mean count of the bigrams of each level, from 0 for unknown ones


def fit_model(levels: np.ndarray) -> Model:
    """Fit from the number of n-grams and of their occurrences per level, for words, bigrams and trigrams.

    Priors follow Good and Turing: on average over all histories the shorter one
    gets the share of n-grams that occur once, which is how often new ones appear.
    """
    number, uses = levels[:, 0].astype(float), levels[:, 1].astype(float)
    usual = uses / np.maximum(number, 1)
    priors = []
    for order in (1, 2):
        low, high = 1e-3, 1e6
        for _ in range(60):
            middle = (low * high) ** 0.5
            new = (uses[order - 1] * middle / (usual[order - 1] + middle)).sum()
            low, high = (middle, high) if new < number[order, 0] else (low, middle)
        priors.append(high)
    kept = (number * 2.0 ** np.arange(MOST_LEVELS)).sum(axis=1) / np.maximum(uses.sum(axis=1), 1)
    return Model(int(levels[0, 1].sum()), int(levels[0, 0].sum()), tuple(priors), tuple((1 - kept[1:]).tolist()),
                 np.concatenate([[0.0], usual[1]]))


def smooth(seen: np.ndarray, history: np.ndarray, shorter: np.ndarray, prior: float, lost: float) -> np.ndarray:
    """Probability after a history; what rounding loses of its occurrences goes to the shorter history's estimate."""
    return (np.minimum(seen, history) + (prior + lost * history) * shorter) / (history + prior)


def _tokens(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of rows: its first row, tokens with an end after each text, the token before each, and its row."""
    for block in blocks(table["text"], lower=True):
        tokens = np.insert(block.hashes, block.first[1:], END)
        doc = np.insert(block.doc, block.first[1:], np.arange(block.rows))
        # A text's first token follows the end of the text before it.
        yield block.row, tokens, np.concatenate([[END], tokens[:-1]]), doc


def _grams(before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bigram and the trigram that end at each token; the lowest bit tells them apart.

    A text's first token has no trigram of its own: its place repeats the bigram.
    """
    pairs = mix(before * _SPREAD + tokens) & ~np.uint64(1)
    triples = mix(np.concatenate([[END], pairs[:-1]]) * _SPREAD + tokens) | np.uint64(1)
    return pairs, np.where(before == END, pairs, triples)


def _count(groups: int):
    def count(key: tuple, table: pa.Table) -> pa.Table:
        """Words of a block, then its bigrams and trigrams, with their counts in training texts."""
        held_out = table["held_out"].to_numpy()
        words, learnt, grams = [], [], []
        for row, tokens, before, doc in _tokens(table):
            train = ~held_out[row + doc]
            words.append(tokens)
            learnt.append(train)
            pairs, triples = _grams(before, tokens)
            grams += [pairs[train], triples[train & (before != END)]]
        source = key[0].as_py()
        distinct, which = np.unique(np.concatenate(words), return_inverse=True)
        of_words = letters(source, distinct, groups, np.bincount(which, weights=np.concatenate(learnt)).astype(np.int64))
        distinct, uses = np.unique(np.concatenate(grams), return_counts=True)
        of_grams = letters(source, distinct, groups, distinct.view(np.uint8).reshape(-1, 8)[:, :NAME_BYTES], uses)
        of_grams |= {"target": [groups + target for target in of_grams["target"]], "c0": of_grams["c1"], "c1": of_grams["c2"]}
        return pa.table({name: pa.array(of_words[name] + of_grams[name], kind) for name, kind in (
            ("target", pa.int32()), ("source", pa.int32()), ("c0", pa.binary()), ("c1", pa.binary()))})
    return count


def _per_level(counts: np.ndarray) -> bytes:
    """Number of n-grams and of their occurrences per level."""
    levels = level(counts)
    return np.array([np.bincount(levels, minlength=MOST_LEVELS), np.bincount(levels, counts, MOST_LEVELS)]).astype(np.int64).tobytes()


def _add_up(groups: int, entry_bytes: int):
    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        """Total counts of a group of hashes: words are answered to the blocks that sent them, n-grams fill a filter segment."""
        target = key[0].as_py()
        uses, rows = column(table, "c1", np.int64)
        if target >= groups:
            value = np.zeros((len(uses), 8), np.uint8)
            value[:, :NAME_BYTES] = np.frombuffer(b"".join(table["c0"].to_pylist()), np.uint8).reshape(-1, NAME_BYTES)
            value = value.view(np.uint64).ravel()
        else:
            value, _ = column(table, "c0", np.uint64)
        distinct, which = np.unique(value, return_inverse=True)
        total = np.bincount(which, weights=uses).astype(np.int64)
        if target >= groups:
            pair = distinct & np.uint64(1) == 0
            sources, hashes = [*LEVELS[1:], SEGMENT], [b""] * 3
            answers = [_per_level(total[pair]), _per_level(total[~pair]), CountFilter.build(distinct, total, entry_bytes).packed.tobytes()]
        else:
            counts, ends = total[which], np.cumsum(rows)
            sources = [*table["source"].to_pylist(), LEVELS[0]]
            hashes = [*[value[a:b].tobytes() for a, b in zip(ends - rows, ends)], b""]
            answers = [*[counts[a:b].tobytes() for a, b in zip(ends - rows, ends)], _per_level(total[total > 0])]
        return pa.table({"source": pa.array(sources, pa.int32()), "target": pa.array([target] * len(sources), pa.int32()),
                         "c0": pa.array(hashes, pa.binary()), "c1": pa.array(answers, pa.binary())})
    return add_up


def _probe(grams: np.ndarray, groups: int, segments: dict[int, bytes]) -> np.ndarray:
    """Levels of those of the ascending ``grams`` that belong to the given filter segments."""
    asked = letters(0, grams, groups)
    found = [CountFilter(segments[groups + target]).levels(np.frombuffer(packed, np.uint64) & np.uint64((1 << 8 * NAME_BYTES) - 1))
             for target, packed in zip(asked["target"], asked["c0"]) if groups + target in segments]
    return np.concatenate([np.zeros(0, np.uint8), *found])


def _ask(groups: int, turn: int, segments):
    def ask(key: tuple, table: pa.Table) -> pa.Table:
        """Levels of a block's distinct n-grams in the segments of one turn."""
        grams = np.unique(np.concatenate([part for _, tokens, before, _ in _tokens(table) for part in _grams(before, tokens)]))
        return pa.table({"source": pa.array([key[0].as_py()], pa.int32()), "target": pa.array([2 * groups + turn], pa.int32()),
                         "c0": pa.array([b""], pa.binary()), "c1": pa.array([_probe(grams, groups, segments.value).tobytes()], pa.binary())})
    return ask


def _score(groups: int, model: Model, segments):
    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        target, packed = answers["target"].to_numpy(), answers["c1"].to_pylist()
        word = column(answers, "c0", np.uint64)[0]
        uses = np.frombuffer(b"".join(part for part, group in zip(packed, target) if group < groups), np.int64)
        order = np.argsort(word)
        word, uses = word[order], uses[order]
        parts = list(_tokens(table))
        grams = [part for _, tokens, before, _ in parts for part in _grams(before, tokens)]
        distinct, which = np.unique(np.concatenate([np.zeros(0, np.uint64), *grams]), return_inverse=True)
        # Segments follow the leading bits of the hashes, so earlier turns answered the first of the distinct n-grams.
        earlier = b"".join(packed[i] for i in np.argsort(target) if target[i] >= groups)
        levels = np.concatenate([np.frombuffer(earlier, np.uint8), _probe(distinct, groups, segments.value)])[which]
        sums, at = [], 0
        for _, tokens, before, doc in parts:
            own = uses[np.searchsorted(word, tokens)]
            base = (own + 1) / (model.tokens + model.distinct + 1)
            pair, triple = levels[at:at + len(tokens)], levels[at + len(tokens):at + 2 * len(tokens)]
            at += 2 * len(tokens)
            rounded = np.concatenate([[0.0], 2.0 ** np.arange(MOST_LEVELS)])
            context = np.concatenate([uses[np.searchsorted(word, before[:1])], own[:-1]])
            two = smooth(rounded[pair], context, base, model.priors[0], model.lost[0])
            context = model.usual[np.concatenate([[0], pair[:-1]])]
            three = np.where(before == END, two, smooth(rounded[triple], context, two, model.priors[1], model.lost[1]))
            rows = int(doc[-1]) + 1
            sums.append(np.column_stack([np.bincount(doc, minlength=rows), np.bincount(doc, weights=own > 0, minlength=rows),
                                         np.bincount(doc, weights=np.log10(base), minlength=rows),
                                         np.bincount(doc, weights=np.log10(three), minlength=rows)]))
        total = np.concatenate(sums) if sums else np.zeros((0, 4))
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"],
                         "n_tokens": total[:, 0].astype(np.int64), "n_known": total[:, 1].astype(np.int64),
                         "base_score": total[:, 2], "score": total[:, 3]})
    return score


def _turns(sizes: dict[int, int], most: int) -> list[list[int]]:
    """Consecutive filter segments that fit into ``most`` bytes together."""
    turns, held = [[]], 0
    for segment in sorted(sizes):
        if turns[-1] and held + sizes[segment] > most:
            turns.append([])
            held = 0
        turns[-1].append(segment)
        held += sizes[segment]
    return turns


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES, pass_bytes: int = PASS_BYTES, entry_bytes: int = ENTRY_BYTES) -> DataFrame:
    """Learn word and n-gram counts from the texts that are not ``held_out``, and score all texts.

    Words, bigrams and trigrams are counted, each in the group that its hash names.
    Word counts stay exact and return to the blocks of texts that hold the word.
    Counts of n-grams are rounded down to powers of two and fill a Bloom filter, a
    segment per group, as large as its entries need.  The segments are broadcast
    to the workers, at most ``pass_bytes`` at a time, and every pass reads the texts
    once more.  A question probes for 1, 2, 4, ... until a test fails; more
    ``entry_bytes`` make a wrong yes rarer than the usual 2 %.  Texts are
    dealt into blocks of about ``block_bytes``, so no task grows with the corpus.

    Returns per input row ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens of training texts), ``train_tokens``, ``base_score``
    (add-one word model) and ``score`` (with n-grams), both log10 probabilities.
    A-Z count as a-z.  A null text is empty and has the end only.  Repeated rows
    count and are scored one by one; an empty table gives no rows.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs.withColumn("held_out", F.coalesce(held_out, F.lit(False))), id_col, text_col, "held_out")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // block_bytes
    texts = texts.withColumn("source", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(groups)).cast("int"))
    answer = "source int, target int, c0 binary, c1 binary"
    with Workspace(spark, "language-model") as work:
        counted = work.store(texts.groupBy("source").applyInArrow(_count(groups), "target int, source int, c0 binary, c1 binary")
                             .groupBy("target").applyInArrow(_add_up(groups, entry_bytes), answer))
        levels = np.zeros((len(LEVELS), 2, MOST_LEVELS), np.int64)
        for row in counted.where(F.col("source").isin(*LEVELS)).select("source", "c1").toLocalIterator():
            levels[LEVELS.index(row["source"])] += np.frombuffer(row["c1"], np.int64).reshape(2, -1)
        filters = counted.where(F.col("source") == SEGMENT)
        turns = _turns(dict(filters.select("target", F.length("c1")).collect()), pass_bytes)
        answers = counted.where("source >= 0")
        for turn, segments in enumerate(turns):
            held = spark.sparkContext.broadcast(
                {row["target"]: bytes(row["c1"]) for row in filters.where(F.col("target").isin(segments)).select("target", "c1").collect()})
            if turn < len(turns) - 1:
                answers = answers.unionAll(work.store(texts.groupBy("source").applyInArrow(_ask(groups, turn, held), answer)))
                held.destroy()
        id_type = texts.schema["doc_id"].dataType.simpleString()
        model = fit_model(levels)
        scored = work.keep(
            texts.groupBy("source").cogroup(answers.groupBy("source")).applyInArrow(
                _score(groups, model, held),
                f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(model.tokens).cast("long")))
        held.destroy()
        return scored

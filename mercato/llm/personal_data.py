"""Personal data in texts: exact patterns, and a sequence tagger that learns from their matches."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import id_and_text
from mercato.llm.tagger import Tagger, encode

KINDS = ("email", "ip", "card", "phone")
# Every kind needs one of these characters, so texts without them hold no personal data.
SIGN = "[0-9@]"
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which keeps long runs cheap.
NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STRIDE = 64, 32
# A tagged span is reported if its characters reach this mean probability.
SURE = 0.95
# Digits that make a number personal when no pattern confirms it.
LEAST_DIGITS = 8
DIGITS = frozenset("0123456789")
# Label of characters from which nothing is learnt.
UNSURE = 255
# How often each item gets a neighbour for the training.
COPIES = 2
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("learnt", pa.bool_())]))


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def pattern_spans(text: str, checksum: bool = True) -> list[tuple[str, int, int]]:
    """Leftmost matches of each kind that pass its check, by kind and position; ``checksum`` is that of cards."""
    found, last = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and LOCAL_PART.match(text[start - 1]):
            start -= 1
        if start < match.start():
            found.append(("email", start, match.end()))
            last = match.end()
    for match in NUMBERS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and (not checksum or luhn(digits)):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _windows(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the overlapping windows around digits and ``@``, and the windows, padded with symbol 0."""
    padded = np.concatenate([np.zeros(STRIDE, np.int64), symbols, np.zeros(2 * WINDOW, np.int64)])
    signs = np.flatnonzero((symbols == 1) | (symbols == encode("@")[0])) + STRIDE
    places = np.unique(np.concatenate([signs // STRIDE + k for k in (-1, 0)]))
    starts = places[places >= 0] * STRIDE
    return starts - STRIDE, padded[starts[:, None] + np.arange(WINDOW)]


def _labels(size: int, spans: list[tuple[str, int, int]]) -> np.ndarray:
    """Label 0 outside; two labels per kind, for its first and for its other characters."""
    labels = np.zeros(size, np.int64)
    for kind, start, end in spans:
        labels[start:end] = 2 * KINDS.index(kind) + 2
        labels[start] -= 1
    return labels


def _training_labels(text: str) -> np.ndarray:
    """Labels by form alone, since single digits cannot show a checksum; UNSURE where a match is too long for one item."""
    labels = _labels(len(text), pattern_spans(text, checksum=False))
    for pattern, most in ((CARD, 19), (PHONE, 15)):
        for match in pattern.finditer(text):
            if sum(c in DIGITS for c in match[0]) > most:
                a, b = match.span()
                labels[a:b][labels[a:b] == 0] = UNSURE
    return labels


def _training_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"].to_pylist():
            symbols = encode(text)
            starts, windows = _windows(symbols)
            labels = np.concatenate([np.zeros(STRIDE, np.int64), _training_labels(text), np.zeros(2 * WINDOW, np.int64)])
            labels = labels[starts[:, None] + STRIDE + np.arange(WINDOW)]
            clear = (labels != UNSURE).all(axis=1)
            rows += [row.astype(np.uint8).tobytes() for row in np.hstack([windows, labels])[clear]]
        yield pa.record_batch([pa.array(rows, pa.binary())], ["window"])


def _side_by_side(windows: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows in which an item of another window follows each item, which the patterns take for one long number."""
    items = []
    for row, own in enumerate(labels):
        edges = np.flatnonzero(np.concatenate([[True], (own[1:] % 2 == 1) | ((own[1:] == 0) & (own[:-1] > 0)), [True]]))
        # An item that touches an end of its window may be cut.
        items += [(row, a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()) if own[a] % 2 and 0 < a and b < WINDOW]
    rng = np.random.default_rng(2)
    made = []
    for row, a, b in items * COPIES if items else ():
        other, c, d = items[rng.integers(len(items))]
        both = [np.concatenate([np.zeros(WINDOW, np.int64), x[row, :b], gap, x[other, c:d], x[row, b:], np.zeros(WINDOW, np.int64)])
                for x, gap in ((windows, encode(" ")), (labels, np.zeros(1, np.int64)))]
        start = WINDOW + a - int(rng.integers(WINDOW // 2))
        made.append([x[start:start + WINDOW] for x in both])
    made = np.array(made, np.int64).reshape(-1, 2, WINDOW)
    return made[:, 0], made[:, 1]


def train_tagger(docs: DataFrame, sample_docs: int = 1000, sample_windows: int = 5000) -> Tagger:
    """Train on windows of at most ``sample_docs`` documents, labelled by the patterns, and on their items side by side.

    Documents are chosen by a hash of their id among those that can hold personal data.
    """
    texts = id_and_text(docs).where(F.col("text").rlike(SIGN))
    chosen = texts.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).distinct()
    rows = (texts.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(_training_windows, "window binary")
            .orderBy(F.xxhash64("window"), "window").limit(sample_windows).toArrow()["window"].to_pylist())
    both = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, 2 * WINDOW).astype(np.int64)
    tagger = Tagger(2 * len(KINDS) + 1)
    windows, labels = both[:, :WINDOW], both[:, WINDOW:]
    more = _side_by_side(windows, labels)
    tagger.fit(np.concatenate([windows, more[0]]), np.concatenate([labels, more[1]]))
    return tagger


def _tagged_spans(text: str, starts: np.ndarray, chances: np.ndarray) -> list[tuple[str, int, int]]:
    """Reconcile overlapping windows: every character takes the mean of their votes, the inner ones counting most."""
    weight = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]) + 1.0
    votes, total = np.zeros((len(text), chances.shape[2])), np.zeros(len(text))
    for start, chance in zip(starts.tolist(), chances):
        a, b = max(start, 0), min(start + WINDOW, len(text))
        votes[a:b] += (chance * weight[:, None])[a - start:b - start]
        total[a:b] += weight[a - start:b - start]
    votes[:, 0] += total == 0
    votes /= np.maximum(total, 1)[:, None]
    # The two labels of a kind count together; a first character starts a new span.
    kinds = np.column_stack([votes[:, 0], votes[:, 1:].reshape(len(text), -1, 2).sum(axis=2)])
    kind, first = kinds.argmax(axis=1), votes[:, 1::2].sum(axis=1) > 0.5
    edges = np.flatnonzero(np.concatenate([[True], (kind[1:] != kind[:-1]) | first[1:], [True]]))
    return [(KINDS[kind[a] - 1], a, b) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())
            if kind[a] and kinds[a:b, kind[a]].mean() >= SURE]


def _plausible(text: str, kind: str, start: int, end: int) -> bool:
    digits = "".join(c for c in text[start:end] if c in DIGITS)
    if kind == "card":
        return 16 <= len(digits) <= 19 and luhn(digits)
    return "@" in text[start:end] if kind == "email" else len(digits) >= LEAST_DIGITS


def _find(tagger: Tagger):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            signed = np.flatnonzero(pc.match_substring_regex(batch["text"], SIGN).to_numpy(zero_copy_only=False))
            for at in range(0, len(signed), 200):
                rows = signed[at:at + 200].tolist()
                texts = [batch["text"][row].as_py() for row in rows]
                cut = [_windows(encode(text)) for text in texts]
                every = np.concatenate([windows for _, windows in cut])
                chances = np.concatenate([tagger.probabilities(every[i:i + 2048]) for i in range(0, len(every), 2048)])
                ends = np.cumsum([len(starts) for starts, _ in cut])
                for row, text, (starts, _), end in zip(rows, texts, cut, ends.tolist()):
                    sure = pattern_spans(text)
                    more = [span for span in _tagged_spans(text, starts, chances[end - len(starts):end])
                            if _plausible(text, *span) and all(span[2] <= a or b <= span[1] for _, a, b in sure)]
                    spans = [(*span, False) for span in sure] + [(*span, True) for span in more]
                    spans.sort(key=lambda span: (KINDS.index(span[0]), span[1]))
                    found[row] = [dict(zip(("kind", "start", "end", "learnt"), span)) for span in spans]
            yield pa.record_batch([batch["doc_id"], pa.array(found, SPANS)], ["doc_id", "spans"])
    return find


def find_personal_data(docs: DataFrame, tagger: Tagger, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of email addresses, IP addresses, card numbers and phone numbers in every text.

    Pattern matches are always reported.  The tagger adds spans that no pattern
    matches, such as numbers in unusual spellings; it reads overlapping windows
    around every digit and ``@``, the characters that all kinds need.

    Returns per input row ``doc_id`` and ``spans``: ``kind``, ``start`` and ``end``
    (code points, end exclusive) and ``learnt`` (added by the tagger), by kind and
    start.  Null and empty texts have none.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_find(tagger), f"doc_id {id_type}, "
                            "spans array<struct<kind: string, start: long, end: long, learnt: boolean>>")

"""Quality rules applied line by line: failing lines go first, then texts that lost too much with them."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from presslake.llm.word_numbers import WordBlock, word_blocks

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words of a repeated stretch
_SPREAD = np.random.default_rng(5).integers(1, 1 << 63, WINDOW + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# Marks that end a sentence, alone or before closing quotes and brackets.
SENTENCE_END = re.compile(r"[.!?…:;؟۔][\"'”’»)\]]*(?:\s|$)|[。！？]")
# Two or more equal signs in a row, as in "now!!" or "free***"; dots may stand for an omission.
SIGN_RUN = re.compile(r"([!?#*$%&=~^<>_+-])\1+")
SEPARATOR = re.compile(r"[|»›•·→>]")
BOILERPLATE = re.compile(
    r"\b(?:cookies?|javascript|privacy policy|terms of (?:use|service)|all rights reserved|lorem ipsum|sign (?:in|up)|log ?in"
    r"|subscribe to|click here|share this|read more|tous droits réservés|mentions légales|alle rechte vorbehalten|impressum"
    r"|datenschutz|todos los derechos reservados|política de privacidad|aviso legal)\b|[{}]",
    re.IGNORECASE,
)
MAX_BOILERPLATE_WORDS = 40
OUTPUT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, words_left long, failed_lines map<string, int>, clean_text string"
)


def failed_rule(line: str, n_words: int) -> str | None:
    """The first rule that a line with words fails.

    ``signs``: a quarter of its words or more carry runs of equal signs. ``navigation``: three or more
    separators, at least one for every five words. ``boilerplate``: a notice of at most 40 words.
    ``unfinished``: no sentence ends in the line.
    """
    if 4 * sum(1 for _ in SIGN_RUN.finditer(line)) >= n_words:
        return "signs"
    separators = len(SEPARATOR.findall(line))
    if separators >= 3 and 5 * separators >= n_words:
        return "navigation"
    if n_words <= MAX_BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None if SENTENCE_END.search(line) else "unfinished"


def repeated_words(block: WordBlock) -> np.ndarray:
    """Per text of a block, the words that stand in a window of five words found twice or more in it."""
    numbers, text = block.numbers.astype(np.uint64), block.text_of_word()
    last = np.maximum(np.diff(block.offsets) - WINDOW + 1, 0)
    starts = np.repeat(block.offsets[:-1] - np.cumsum(last) + last, last) + np.arange(last.sum())
    keys = text[starts].astype(np.uint64) * _SPREAD[WINDOW]
    for i in range(WINDOW):
        keys += numbers[starts + i] * _SPREAD[i]
    _, window, times = np.unique(keys, return_inverse=True, return_counts=True)
    twice = starts[times[window] > 1]
    cover = np.zeros(len(numbers) + WINDOW + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + WINDOW, -1)
    covered = np.cumsum(cover)[: len(numbers)] > 0
    return np.bincount(text[covered], minlength=len(block.words))


def clean_lines(text: str) -> tuple[list[str], int, int, Counter]:
    """The lines that pass, their words, the lines equal to an earlier one, and the failures of each rule."""
    kept, left, repeats, failed, seen = [], 0, 0, Counter(), set()
    for line in text.split("\n"):
        n_words = len(line.encode().split())
        if not n_words:
            continue
        rule = failed_rule(line, n_words)
        if line in seen:
            repeats += 1
            rule = rule or "repeated"
        seen.add(line)
        if rule:
            failed[rule] += 1
        else:
            kept.append(line)
            left += n_words
    return kept, left, repeats, failed


def clean_by_lines(documents: DataFrame, min_left_percent: int = 50) -> DataFrame:
    """Clean each whole text line by line and judge it by what is left.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A text fails outright
    (``base_failed``) with fewer than ten words, or when over a fifth of them stand in repeated windows
    of five words. Any other is ``kept`` if its passing lines hold ``min_left_percent`` of its words.
    ``clean_text`` holds the passing lines, ``words_left`` counts their words, ``failed_lines`` the lines
    each rule removed. Further columns: n_words, word_chars (code points in words), n_symbols (any of
    ``#*$%&|<>``), n_dup_lines (lines equal to an earlier one) and n_repeat_words. Null and empty texts
    count nothing and fail. Repeated rows each give a row. Nothing is shuffled.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), [t or "" for t in batch.column(1).to_pylist()]
            for block in word_blocks([t.encode() for t in texts]):
                rows = []
                for i, n_repeat, n_words in zip(block.rows, repeated_words(block).tolist(), np.diff(block.offsets).tolist(), strict=True):
                    text = texts[i]
                    lines, left, repeats, failed = clean_lines(text)
                    base_failed = n_words < 10 or 100 * n_repeat > 20 * n_words
                    rows.append(
                        {
                            "doc_id": ids[i],
                            "n_words": n_words,
                            "word_chars": len(text) - sum(map(text.count, WHITE)),
                            "n_symbols": sum(map(text.count, SYMBOLS)),
                            "n_dup_lines": repeats,
                            "n_repeat_words": n_repeat,
                            "base_failed": base_failed,
                            "kept": not base_failed and 100 * left >= min_left_percent * n_words,
                            "words_left": left,
                            "failed_lines": list(failed.items()),
                            "clean_text": "\n".join(lines),
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("doc_id", pa.int64())]
        + [(c, pa.int64()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("words_left", pa.int64())]
        + [("failed_lines", pa.map_(pa.string(), pa.int32())), ("clean_text", pa.string())]
    )
    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(judge, OUTPUT)

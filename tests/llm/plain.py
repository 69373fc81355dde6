"""Naive reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import groupby

import xxhash

from tests.llm.samples import Document


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_intervals(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal half-open intervals."""
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [(run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in groups)]


def find_repeated_word_positions(
    docs: list[Document], window: int
) -> dict[Document, set[int]]:
    def sort_key(doc: Document) -> tuple:
        return doc[0] is None, doc[0], zlib.crc32((doc[1] or "").encode())

    seen, positions_by_doc = set(), {}
    for doc in sorted(set(docs), key=sort_key):
        tokens, positions_by_doc[doc] = words(doc[1]), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                positions_by_doc[doc].update(range(start, start + window))
            seen.add(ngram)
    return positions_by_doc


def find_repeated_byte_positions(texts: list[bytes], length: int) -> list[set[int]]:
    doc_ngrams = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    doc_starts = [
        {i for i, ngram in enumerate(ngrams) if counts[ngram] > 1}
        for ngrams in doc_ngrams
    ]
    return [
        {i for a, b in to_intervals(starts) for i in range(a, b + length - 1)}
        for starts in doc_starts
    ]


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words((text or "").encode().lower().decode())
    starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
    shingles = [" ".join(tokens[i : i + shingle_size]) for i in starts]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bit_counts = (
        sum(hash_value >> bit & 1 for hash_value in hashes) for bit in range(64)
    )
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def components(fingerprints: set[int], radius: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for fp in fingerprints:
        neighbours = {
            other for other in fingerprints if (fp ^ other).bit_count() <= radius
        }
        connected = [group for group in groups if group & neighbours]
        groups = [group for group in groups if group not in connected] + [
            {fp}.union(*connected)
        ]
    return groups


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j for i, ngram in enumerate(trigrams) if counts[ngram] > 1 for j in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def base_spans(text: str) -> list[tuple[str, int, int]]:
    def get_digits(match: str) -> list[int]:
        return [int(char) for char in re.findall("[0-9]", match)]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(sum(divmod(digit << i % 2, 10)) for i, digit in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(get_digits(match)) <= 19
            and is_luhn_valid(get_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(get_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])

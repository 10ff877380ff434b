"""Brute-force reference implementations of the operators, using dicts of id to text."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def deduplicate_lines(
    texts: dict[int, str], min_length: int = 40, min_documents: int = 5
) -> dict:
    """Return each document's remaining lines after line deduplication."""

    def normalise(line: str) -> str:
        return line.strip(string.whitespace).translate(_LOWER)

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)

    def should_keep(line: str, doc_id: int) -> bool:
        ids = doc_ids_by_line[normalise(line)]
        return (
            len(normalise(line)) < min_length
            or len(ids) < min_documents
            or doc_id == max(ids)
        )

    return {
        n: [line for line in text.split("\n") if should_keep(line, n)]
        for n, text in texts.items()
    }


def remove_repeated_spans(texts: dict[int, str], length: int = 50) -> dict:
    """Return the retained bytes and removed spans for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = texts[doc_id].encode()
        windows = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                mask[offset : offset + length] = b"x" * length
        seen.update(windows)
        retained_bytes = bytes(byte for byte, masked in zip(data, mask) if not masked)
        results[doc_id] = (
            retained_bytes,
            [match.span() for match in re.finditer(b"x+", mask)],
        )
    return results


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    """Return a text's word n-grams; fewer than ``width`` words form a single shingle."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_near_duplicate_groups(texts: dict[int, str], width: int) -> dict:
    """Compare all pairs to get each document's shingle count and its component's minimum id."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(shingle_sets, 2):
        min_size, max_size = sorted((len(shingle_sets[left]), len(shingle_sets[right])))
        overlap = (
            len(shingle_sets[left] & shingle_sets[right])
            if 5 * min_size >= 4 * max_size
            else 0
        )
        if overlap and 5 * overlap >= 4 * (min_size + max_size - overlap):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id])) for doc_id in texts
    }


def leaks(texts: dict[int, str], items: dict[int, str], percent: int = 80) -> dict:
    """Return the containment of each (document, benchmark item) pair that meets the threshold."""

    def get_normalised_shingles(text: str) -> set:
        return shingles(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", text.lower()), 5
        )

    shingles_by_item = {
        item_id: get_normalised_shingles(text) for item_id, text in items.items()
    }
    return {
        (doc_id, item_id): len(item_shingles & doc_shingles) / len(item_shingles)
        for doc_id, doc_shingles in (
            (doc_id, get_normalised_shingles(text)) for doc_id, text in texts.items()
        )
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and 100 * len(item_shingles & doc_shingles) >= percent * len(item_shingles)
    }


def find_standalone_secrets(text: str) -> list[tuple[str, int, int]]:
    """Return the kind, start and end of each secret that needs no paired credential."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])

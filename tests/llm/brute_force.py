"""Brute-force reference implementations of the corpus operators."""

import itertools
import re
from collections import Counter
from collections.abc import Iterable


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(
    texts: dict[int, str | None],
) -> dict[int, tuple[int, int, bool]]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if (n_shared := len(shingles[a] & shingles[b]))
        and 100 * n_shared >= 75 * len(shingles[a] | shingles[b])
    ]
    roots = find_connected_components(shingles, edges)
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


def repeated_passages(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        result[doc_id] = (
            len(data),
            spans,
            bytes(
                b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
            ),
        )
    return result

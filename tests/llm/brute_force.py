"""Brute-force reference implementations of the exact operators."""

import math
import re
from collections import Counter
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_spans(
    texts: list[str | None], window: int
) -> list[tuple[list[dict], bytes]]:
    """Return each text's repeated spans and the bytes that remain after removing them."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + window] for data in encoded for i in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        repeat_mask = [False] * len(data)
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                repeat_mask[i : i + window] = [True] * window
        offset_groups = groupby(range(len(data)), repeat_mask.__getitem__)
        spans = [list(span) for is_repeated, span in offset_groups if is_repeated]
        remaining = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results.append(
            ([{"start": span[0], "stop": span[-1] + 1} for span in spans], remaining)
        )
    return results


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def near_duplicates(
    texts: dict[int, str | None], size: int, percent: int
) -> list[dict]:
    shingles = {doc_id: shingle_set(text, size) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (n_shared := len(shingles[a] & shingles[b]))
        and 100 * n_shared >= percent * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": min_id,
            "kept": doc_id == min_id,
        }
        for doc_id, min_id in sorted(components(shingles, edges).items())
    ]


def compute_text_metrics(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def top_inner_products(
    vectors: list[tuple], query_ids: set[int], k: int
) -> list[tuple]:
    quantized = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in vectors
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    hits = []
    for query_id, query in sorted(dict(quantized).items()):
        if query_id in query_ids:
            candidates = [
                (-sum(map(int.__mul__, query, v)), vec_id)
                for vec_id, v in quantized
                if vec_id != query_id
            ]
            ranked = sorted(candidates)
            hits += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(ranked[:k], 1)
            ]
    return hits


def ppm_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusion."""
    counts_by_context: dict[bytes, Counter] = {}
    for data in (b" " * order + example.encode() for example in training_texts):
        for i in range(order, len(data)):
            for depth in range(order + 1):
                counts_by_context.setdefault(data[i - depth : i], Counter())[
                    data[i]
                ] += 1
    data, bits = b" " * order + text.encode(), 0.0
    for i in range(order, len(data)):
        excluded = set()
        for depth in range(order, -1, -1):
            byte_counts = counts_by_context.get(data[i - depth : i], {})
            total = sum(
                n for byte, n in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            if byte_counts:
                bits += math.log2(total / byte_counts.get(data[i], len(byte_counts)))
            if data[i] in byte_counts:
                break
            excluded.update(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits

"""Brute-force reference implementations of the operators. Documents are ``(doc_id, text)`` pairs."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

Documents = list[tuple[int | None, str | None]]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def normalize_documents(docs: Documents) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in docs if doc_id is not None]


def positions_to_spans(removed_mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for is_removed, run in groupby(
            range(len(removed_mask)), key=removed_mask.__getitem__
        )
        if is_removed
    )
    return [(run[0], run[-1] + 1) for run in runs]


def without_repeated_bytes(docs: Documents, width: int) -> list[tuple]:
    """Remove every repeated ``width``-byte window and return ``(doc_id, kept bytes, removed spans)`` per row."""
    encoded = [(doc_id, text.encode()) for doc_id, text in normalize_documents(docs)]
    counts = Counter(
        data[i : i + width] for _, data in encoded for i in range(len(data) - width + 1)
    )
    result = []
    for doc_id, data in encoded:
        removed_mask = [False] * len(data)
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removed_mask[i : i + width] = [True] * width
        result.append(
            (
                doc_id,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removed_mask)
                    if not is_removed
                ),
                positions_to_spans(removed_mask),
            )
        )
    return sorted(result)


def without_repeated_passages(docs: Documents, width: int) -> list[tuple]:
    """Remove ``width``-word windows seen under a lower id and return ``(doc_id, word count, kept words, removed spans)`` per row."""
    first_doc_ids, result = {}, []
    for doc_id, text in sorted(normalize_documents(docs)):
        doc_words = words(text)
        removed_mask = [False] * len(doc_words)
        for i in range(len(doc_words) - width + 1):
            if (
                first_doc_ids.setdefault(" ".join(doc_words[i : i + width]), doc_id)
                < doc_id
            ):
                removed_mask[i : i + width] = [True] * width
        result.append(
            (
                doc_id,
                len(doc_words),
                [
                    word
                    for word, is_removed in zip(doc_words, removed_mask)
                    if not is_removed
                ],
                positions_to_spans(removed_mask),
            )
        )
    return sorted(result)


def similar_pairs(
    docs: Documents, n: int = 5, threshold: float = 0.8
) -> dict[tuple[int, int], float]:
    ngram_sets = {}
    for doc_id, text in normalize_documents(docs):
        doc_words = words(text.lower())
        ngram_sets[doc_id] = {
            " ".join(doc_words[i : i + n])
            for i in range(max(1, len(doc_words) - n + 1))
        }
    inverted_index = defaultdict(list)
    for doc_id in sorted(ngram_sets):
        for ngram in ngram_sets[doc_id]:
            inverted_index[ngram].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    jaccard = {
        (a, b): overlap / (len(ngram_sets[a]) + len(ngram_sets[b]) - overlap)
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in jaccard.items()
        if similarity >= threshold
    }


def roots(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def near_duplicate_classes(
    docs: Documents, n: int = 5, threshold: float = 0.8
) -> list[tuple]:
    """Cluster near-duplicates and return ``(doc_id, class_id, n_links)`` per document."""
    pairs = list(similar_pairs(docs, n, threshold))
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)
    cluster_ids = roots([doc_id for doc_id, _ in normalize_documents(docs)], pairs)
    return sorted(
        (doc_id, root, degrees[doc_id]) for doc_id, root in cluster_ids.items()
    )

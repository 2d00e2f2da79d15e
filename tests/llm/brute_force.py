"""Brute-force reference implementations of the deduplication operators."""

from collections import Counter
from itertools import combinations, groupby


def split_words(text):
    return (text or "").encode().split()


def sliding_windows(items, length):
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def merge_covered_ranges(starts, length):
    covered = sorted({start + offset for start in starts for offset in range(length)})
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(enumerate(covered), lambda pair: pair[1] - pair[0])
    )
    return [(run[0], run[-1] + 1) for run in runs]


def find_repeated_byte_ranges(texts, length):
    ngrams_by_doc = [sliding_windows((text or "").encode(), length) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        merge_covered_ranges(
            [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1], length
        )
        for ngrams in ngrams_by_doc
    ]


def find_repeated_word_ranges(texts, length):
    seen, ranges = set(), []
    for text in texts:
        ngrams = sliding_windows(tuple(split_words(text)), length)
        ranges.append(
            merge_covered_ranges(
                [i for i, ngram in enumerate(ngrams) if ngram in seen], length
            )
        )
        seen.update(ngrams)
    return ranges


def shingle_set(text, length):
    words = tuple(word.lower() for word in split_words(text))
    return set(sliding_windows(words, min(length, len(words)))) if words else set()


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def near_duplicate_components(texts, length):
    pairs = combinations(enumerate(shingle_set(text, length) for text in texts), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    return label_connected_components(len(texts), edges)


def is_one_edit_apart(first, second):
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(shorter, longer)) == 1
    return len(longer) - len(shorter) == 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_spelling_variants(counts):
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            count,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, count in sorted(counts.items())
    ]

"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return (text index, template index) pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing subsequence is
    kept. Gaps between anchors are aligned the same way, since a word that repeats overall may be unique within a gap.
    """
    pairs: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, tmpl_lo), (text_hi, tmpl_hi) = gaps.pop()
        while (
            text_lo >= 0
            and text_lo + 1 < text_hi
            and tmpl_lo + 1 < tmpl_hi
            and text[text_lo + 1] == template[tmpl_lo + 1]
        ):
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
            pairs.append((text_lo, tmpl_lo))
        while (
            text_hi < len(text)
            and text_lo + 1 < text_hi
            and tmpl_lo + 1 < tmpl_hi
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        gap_anchors = _anchors(
            text[text_lo + 1 : text_hi], template[tmpl_lo + 1 : tmpl_hi]
        )
        if anchors := [(text_lo + 1 + i, tmpl_lo + 1 + j) for i, j in gap_anchors]:
            pairs += anchors
            gaps += pairwise([(text_lo, tmpl_lo), *anchors, (text_hi, tmpl_hi)])
    return sorted(pairs)


def _anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return anchor pairs from words that are unique in both sequences.

    If there are none (e.g. a notice appears twice), fall back to the first occurrence of the rarest shared word.
    """
    text_counts = Counter(text)
    template_counts = Counter(template)
    unique_positions = {
        word: j
        for j, word in enumerate(template)
        if text_counts[word] == template_counts[word] == 1
    }
    if unique_positions:
        return longest_increasing(
            [
                (i, unique_positions[word])
                for i, word in enumerate(text)
                if word in unique_positions
            ]
        )
    if shared_words := [word for word in template_counts if word in text_counts]:
        rarest = min(
            shared_words, key=lambda word: text_counts[word] * template_counts[word]
        )
        return [(text.index(rarest), template.index(rarest))]
    return []


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by each pair's second element, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [index]
    subsequence = []
    index = pile_tops[-1] if pile_tops else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]

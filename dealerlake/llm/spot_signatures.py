"""Document fingerprinting with spot signatures, using only built-in Spark expressions.

Based on Theobald, Siddharth and Paepcke, "SpotSigs" (2008). Articles and auxiliary verbs are common in prose and rare
in boilerplate such as menus and banners. Each one anchors a signature: a hash of the anchor and a short chain of the
content words after it. A text's fingerprint is its set of signatures, compared by Jaccard similarity.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealerlake.llm.corpus import text_or_empty

# Articles, auxiliary verbs and the most common connectives, one line each for English, French, German and Spanish.
ANCHORS = tuple("""
    a an the this that is are was were be been has have had do does did can could will would of and
    le la les un une des du est sont était ont de et
    der die das den dem ein eine ist sind war hat haben wird von und
    el los las una del es son fue ha han y que
    """.split())

# Additional stop words to skip when building chains, in the same language order.
STOP_WORDS = tuple("""
    to in on at by for with from as or but not it its he she we you they i
    à au aux en dans par pour sur avec qui ce il elle ne pas se ou
    zu im mit auf für als auch nicht sich er sie
    al con por para su lo no como
    """.split())


@dataclass(frozen=True)
class SpotRule:
    """Signature settings. A chain takes every ``distance``-th content word after an anchor, up to ``chain_length``."""

    anchors: tuple[str, ...] = ANCHORS
    skipped_words: tuple[str, ...] = STOP_WORDS
    distance: int = 2
    chain_length: int = 3

    def signatures(self, text: Column) -> Column:
        """Return the sorted, distinct 64-bit signatures of a non-null text. The result is never empty.

        Words are lowercased runs of letters and digits. Chains are truncated at the end of the text. If a text has no
        chains (e.g. a list or an unsupported language), every word is an anchor. A text with no words is hashed whole.
        """

        def build_signatures(words: Column) -> Column:
            all_chains = F.transform(
                words, lambda word, pos: self._chain(word, words, pos + 1)
            )
            fallback = F.when(F.size(words) > 0, all_chains).otherwise(
                F.array(F.xxhash64(text))
            )
            return _let(
                self._anchored(words),
                lambda chains: F.when(F.size(chains) > 0, chains).otherwise(fallback),
            )

        words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
        return F.sort_array(F.array_distinct(_let(words, build_signatures)))

    def _anchored(self, words: Column) -> Column:
        """Return the hashes of the chains that start at anchor words.

        The n-th stop word, at position p, is preceded by p - n content words, so its chain is found without a search.
        """
        stop_words = [*self.anchors, *self.skipped_words]
        stop_positions = F.array_compact(
            F.transform(words, lambda word, pos: F.when(word.isin(stop_words), pos))
        )

        def build_chains(content: Column) -> Column:
            def build_chain(pos: Column, n: Column) -> Column:
                starts_chain = words[pos].isin(*self.anchors) & (
                    pos - n + self.distance <= F.size(content)
                )
                return F.when(starts_chain, self._chain(words[pos], content, pos - n))

            return F.array_compact(F.transform(stop_positions, build_chain))

        return _let(F.filter(words, lambda word: ~word.isin(stop_words)), build_chains)

    def _chain(self, anchor: Column, content: Column, start_index: Column) -> Column:
        offsets = range(
            self.distance - 1, self.distance * self.chain_length, self.distance
        )
        return F.xxhash64(
            anchor, *(F.get(content, start_index + offset) for offset in offsets)
        )


DEFAULT_RULE = SpotRule()


def add_signatures(
    docs: DataFrame,
    rule: SpotRule = DEFAULT_RULE,
    text_col: str = "text",
    output_col: str = "signatures",
) -> DataFrame:
    """Add a column with the signature set of each full text. Signatures are deterministic; null is treated as empty.

    Rows are processed independently, including duplicates, and empty input gives empty output. Existing columns are
    preserved, including nulls, except that ``output_col`` is overwritten. Does not shuffle.
    """
    return docs.withColumn(output_col, rule.signatures(text_or_empty(text_col)))


def as_fingerprint(signatures: Column | str) -> Column:
    """Encode a signature set as a string with 16 hex digits per signature."""
    return F.lower(
        F.concat_ws(
            "",
            F.transform(
                signatures, lambda signature: F.lpad(F.hex(signature), 16, "0")
            ),
        )
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket a set by ``size``. Sets with similarity >= ``threshold`` fall in the same or adjacent buckets."""
    bucket_width = -math.log(threshold) + 1e-6 if threshold else math.inf
    return F.floor(F.log(size) / bucket_width)


def pruned_jaccard_similarity(
    left: Column | str, right: Column | str, threshold: float = 0.0
) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if their sizes rule out reaching ``threshold``.

    The intersection is skipped for pairs pruned by length bucket or size ratio.
    """
    sizes = F.size(left), F.size(right)
    bucket_distance = F.abs(
        length_partition(sizes[0], threshold) - length_partition(sizes[1], threshold)
    )
    is_candidate = (bucket_distance <= 1) & (
        F.least(*sizes) / F.greatest(*sizes) >= threshold
    )
    jaccard = _let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: overlap / (sizes[0] + sizes[1] - overlap),
    )
    return F.when(is_candidate, jaccard).otherwise(0.0)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once where Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda x: func(x))[0]

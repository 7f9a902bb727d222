"""A trigram index of page IDs that narrows a regex search down to a few candidates (Cox, 2012).

The index only prunes IDs that cannot match. The regex is still applied to the rest, so results equal a full scan's.
"""

import math
import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_repeat,
    col,
    count,
    explode,
    length,
    lit,
    substring,
    transform,
    translate,
)

# Use the index only if the postings to read are at most this fraction of the ID count. Above that, a scan is cheaper.
MAX_POSTINGS_SHARE = 0.25

# Besides A to Z, these match an ASCII letter case-insensitively: dotted I, dotless i, long s and the Kelvin sign.
_CASED = string.ascii_uppercase + "\u0130\u0131\u017f\u212a"
_FOLDED = string.ascii_lowercase + "iisk"
# The supported regex tokens. Patterns with any other syntax, such as flags or lookarounds, fall back to a full scan.
_REGEX_TOKEN = re.compile(
    r"""(?:
        (?P<open>\((?:\?:|(?!\?))) | (?P<close>\)) | (?P<bar>\|)
        | (?P<literal>\\[!-/:-@\[-`{-~] | (?![.^$|?*+()\[\]{}\\])[ -~])
        | [.^$] | \\[dDwWsSAz] | \[\^?(?!\^)[^\[\]\\]+\] | [^ -~]
    )(?P<repeat>(?:[?*+]|\{\d+(?:,\d*)?\})[?+]?)?""",
    re.VERBOSE,
)


class IdIndex(NamedTuple):
    postings: DataFrame  # trigram, doc_id
    lengths: (
        DataFrame  # trigram, n_ids; the empty trigram's row holds the total ID count
    )


def build_id_index(pages: DataFrame) -> IdIndex:
    """Build a trigram index of a table with unique IDs. Both outputs are sorted, so filters can skip most files."""
    folded = col("folded")
    ids = pages.select(
        "doc_id",
        translate(col("doc_id").cast("string"), _CASED, _FOLDED).alias("folded"),
    )
    trigrams = transform(
        array_repeat(lit(0), length(folded) - 2),
        lambda _, i: substring(folded, i + 1, 3),
    )
    postings = ids.select(
        explode(array_append(array_distinct(trigrams), "")).alias("trigram"), "doc_id"
    )
    lengths = postings.groupBy("trigram").agg(count("*").alias("n_ids"))
    return IdIndex(
        postings.filter(col("trigram") != "").orderBy("trigram", "doc_id"),
        lengths.orderBy("trigram"),
    )


def find_candidate_ids(index: IdIndex, pattern: str) -> DataFrame | None:
    """Return a superset of the IDs that match case-insensitively, or None if the index is not selective enough."""
    literals = "".join(
        (token["literal"] or "\n")[-1]
        for token in _REGEX_TOKEN.finditer(pattern.strip())
    )
    counts_df = index.lengths.filter(
        col("trigram").isin("", *_extract_trigrams(literals))
    )
    posting_counts = dict(counts_df.select("trigram", "n_ids").collect())
    required = select_required_trigrams(
        pattern, lambda trigram: posting_counts.get(trigram, 0)
    )
    if required is None or sum(
        posting_counts.get(trigram, 0) for trigram in required
    ) > MAX_POSTINGS_SHARE * posting_counts.get("", 0):
        return None
    return (
        index.postings.filter(col("trigram").isin(*required))
        .select("doc_id")
        .distinct()
    )


def select_required_trigrams(
    pattern: str, get_posting_count: Callable[[str], int]
) -> set[str] | None:
    """Return the trigram set with the fewest postings such that every match contains one, or None if there is none."""
    tokens = list(_REGEX_TOKEN.finditer(pattern.strip()))
    if "".join(token[0] for token in tokens) != pattern.strip():
        return None

    def cost(trigrams: set[str] | None) -> float:
        return math.inf if trigrams is None else sum(map(get_posting_count, trigrams))

    def parse_group(token_iter: Iterator[re.Match | None]) -> set[str] | None:
        """Consume tokens to the end of a group, and return the union of each branch's cheapest required trigrams."""
        branches, candidates, literal_run = [], [None], ""
        for token in token_iter:
            if token and token["literal"] and not token["repeat"]:
                literal_run += token["literal"][-1]
                continue
            candidates += [{trigram} for trigram in _extract_trigrams(literal_run)]
            literal_run = ""
            if token and token["open"]:
                candidates.append(parse_group(token_iter))
            elif not token or token["bar"] or token["close"]:
                branches.append(min(candidates, key=cost))
                candidates = [None]
                if not token or token["close"]:
                    return (
                        None
                        if None in branches or (token and token["repeat"])
                        else set().union(*branches)
                    )
        return None

    return parse_group(iter([*tokens, None]))


def _extract_trigrams(text: str) -> list[str]:
    return [text[start : start + 3].lower() for start in range(len(text) - 2)]

"""Title text rules, written as native Column expressions.

Three rules live here:

* ``headline_case``: editorial headline casing. The title is lower-cased and split on single
  spaces (empty words kept, so spacing survives). Small words stay lower case unless they are
  first, last, or follow a word ending in ``:``, ``?`` or ``!``; every other word gets the first
  character of each hyphen-separated part upper-cased, after any leading punctuation, and a part
  that starts with ``mc`` also gets its third character upper-cased (``McKinley``).
* ``word_case``: the common "title" string method: in every maximal run of cased letters the
  first letter is upper case and the rest lower case; anything else ends a run.
* ``strip_title_quotes``: removes the literal double quotes that enclose raw titles.

Spark's ``initcap`` only splits on spaces, so neither casing rule can use it. The expressions
use ``split``/``regexp_extract_all`` with higher-order ``transform`` so they stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words kept in lower case by headline casing unless first, last or after : ? !
SMALL_WORDS = (
    "a", "an", "and", "as", "at", "but", "by", "for", "if", "in", "of", "on", "or", "the",
    "to", "via", "vs",
)

# ASCII punctuation, the same set as Python's string.punctuation.
_PUNCT_CHARS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
# Characters that have case (upper, lower or title case, including the Other_* properties).
_CASED = r"\p{IsUppercase}\p{IsLowercase}\p{IsTitlecase}"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part_facts(part: Column) -> Column:
    return F.struct(part.alias("p"), F.ltrim(part, F.lit(_PUNCT_CHARS)).alias("rest"))


def _capitalise_part(s: Column) -> Column:
    """Upper-case the first character after leading punctuation, and the third after ``mc``."""
    p, rest = s["p"], s["rest"]
    lead = F.substr(p, F.lit(1), F.length(p) - F.length(rest))
    mc = rest.startswith("mc") & (F.length(rest) >= 3)
    head = F.when(mc, F.concat(F.lit("Mc"), F.upper(F.substr(rest, F.lit(3), F.lit(1))))).otherwise(
        F.upper(F.substr(rest, F.lit(1), F.lit(1)))
    )
    tail = F.when(mc, F.substr(rest, F.lit(4))).otherwise(F.substr(rest, F.lit(2)))
    return F.concat(lead, head, tail)


def headline_case(title: Column | str) -> Column:
    """Headline case; NULL stays NULL.

    Spark evaluates lambda bodies without sharing repeated sub-expressions, so each word's
    facts (small or not, given its place) and each part's trimmed form are first computed into
    structs by one ``transform`` and then consumed by the next. Trims by a character set stand
    in for regular expressions.
    """
    words = F.split(F.lower(_as_col(title)), " ", -1)
    last = F.size(words) - 1

    def facts(word: Column, i: Column) -> Column:
        core = F.btrim(word, F.lit(_PUNCT_CHARS))
        prev_end = F.substr(F.get(words, i - 1), F.lit(-1), F.lit(1))
        after_stop = F.coalesce(prev_end.isin(":", "?", "!"), F.lit(False))
        small = core.isin(*SMALL_WORDS) & (i > 0) & (i < last) & ~after_stop
        return F.struct(word.alias("w"), small.alias("small"))

    def one_word(s: Column) -> Column:
        parts = F.transform(F.split(s["w"], "-", -1), _part_facts)
        capitalised = F.array_join(F.transform(parts, _capitalise_part), "-")
        return F.when(s["small"], s["w"]).otherwise(capitalised)

    return F.array_join(F.transform(F.transform(words, facts), one_word), " ")


def word_case(title: Column | str) -> Column:
    """Capitalise every run of cased letters, lower-case the rest of the run; NULL stays NULL."""
    runs = F.regexp_extract_all(_as_col(title), F.lit(f"([{_CASED}]+|[^{_CASED}]+)"), 1)

    def one_run(run: Column) -> Column:
        return F.when(
            run.rlike(f"^[{_CASED}]"),
            F.concat(F.upper(F.substr(run, F.lit(1), F.lit(1))), F.lower(F.substr(run, F.lit(2)))),
        ).otherwise(run)

    return F.array_join(F.transform(runs, one_run), "")


def strip_title_quotes(title: Column | str) -> Column:
    """Trim outer spaces and peel enclosing double-quote pairs, trimming after each pair.

    ``"QUIET COVE"`` and ``\"\"\"QUIET COVE\"\"\"`` both give ``QUIET COVE``; inner quotes stay;
    NULL and empty stay as they are. Applying it twice equals applying it once.

    The peeling loop has a closed form: with ``lead`` and ``trail`` the runs of spaces and
    quotes at each end, ``k`` = the smaller quote count of the two runs is the number of pairs
    removed; what survives of each run starts (or ends) at its next quote. Only character-set
    trims and ``substring_index`` are used, no regular expression or loop.
    """
    t = F.trim(_as_col(title))
    n = F.length(t)
    lead_len = n - F.length(F.ltrim(t, F.lit(' "')))
    trail_len = n - F.length(F.rtrim(t, F.lit(' "')))
    lead = F.substr(t, F.lit(1), lead_len)
    trail = F.substr(t, n - trail_len + 1, trail_len)

    def quotes_in(x: Column) -> Column:
        return F.length(x) - F.length(F.replace(x, F.lit('"'), F.lit("")))

    q_lead, q_trail = quotes_in(lead), quotes_in(trail)
    k = F.least(q_lead, q_trail)
    quote = F.lit('"')
    kept_lead = F.when(
        q_lead > k,
        F.concat(quote, F.call_function("substring_index", lead, quote, k - q_lead)),
    ).otherwise(F.lit(""))
    kept_trail = F.when(
        q_trail > k,
        F.concat(F.call_function("substring_index", trail, quote, q_trail - k), quote),
    ).otherwise(F.lit(""))
    middle = F.substr(t, lead_len + 1, n - lead_len - trail_len)
    only_quotes = lead_len == n
    odd_quotes = F.when(quotes_in(t) % 2 == 1, quote).otherwise(F.lit(""))
    return F.when(t.isNull(), t).when(only_quotes, odd_quotes).otherwise(
        F.concat(kept_lead, middle, kept_trail)
    )


def title_key(title: Column | str, fold_case: bool = False) -> Column:
    """A comparison form of a title: outer spaces and enclosing quotes removed; NULL for empty."""
    t = strip_title_quotes(title)
    if fold_case:
        t = F.lower(t)
    return F.when(t != "", t)

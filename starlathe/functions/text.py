"""Text column functions: trimming, blank tests, case rules, tag stripping,
labels and keyword lookup.  All are built-in expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c: ColumnOrName) -> Column:
    """True when NULL or empty after trimming white space."""
    x = _col(c)
    return x.isNull() | (strip_ws(x) == "")


def is_digits(c: ColumnOrName) -> Column:
    """True when the text is one or more ASCII digits only (NULL gives False)."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def collapse_ws(c: ColumnOrName) -> Column:
    """Trim and collapse runs of white space to one space."""
    return strip_ws(F.regexp_replace(_col(c), r"\s+", " "))


def title_case(c: ColumnOrName) -> Column:
    """Upper-case every letter that follows a non-letter, lower-case all others.

    ``initcap`` restarts only after spaces; here any non-letter (digit,
    hyphen, apostrophe) starts a new word.
    """
    lowered = F.lower(_col(c))
    # Split into runs of letters and non-letters, raise the first letter of
    # each letter run, and glue the pieces back together.
    parts = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    raised = F.transform(parts, lambda p: F.when(
        p.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
        .otherwise(p))
    return F.when(lowered.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(raised, ""))


def strip_tags(c: ColumnOrName) -> Column:
    """Remove markup: every non-overlapping match of ``<[^<]+?>``, left to right."""
    return F.regexp_replace(_col(c), r"<[^<]+?>", "")


def paren_label(a: ColumnOrName, b: ColumnOrName, sep_open: str = "(",
                sep_close: str = ")") -> Column:
    """``a(b)``; NULL when either part is NULL (``concat`` propagates NULL)."""
    return F.concat(_col(a), F.lit(sep_open), _col(b), F.lit(sep_close))


def keyword_label(text: ColumnOrName, lexicon: Mapping[str, str]) -> Column:
    """Label of the first word of ``text`` found in ``lexicon``.

    Text is lower-cased, apostrophes and full stops are deleted and the rest
    is split on white space; NULL when no word is a key or text is NULL.
    """
    if not lexicon:
        return F.lit(None).cast("string")
    lex = F.create_map(*[F.lit(x) for kv in sorted(lexicon.items()) for x in kv])
    words = F.split(F.regexp_replace(F.lower(_col(text)), r"['.]", ""), r"(?U)\s+")
    hits = F.filter(words, lambda w: (w != "") & F.map_contains_key(lex, w))
    return F.try_element_at(lex, F.try_element_at(hits, F.lit(1)))


def correct_tokens(c: ColumnOrName, fixes: Mapping[str, str], sep: str = ",") -> Column:
    """Map each trimmed ``sep``-separated token through ``fixes``; an empty
    replacement deletes the token; tokens are re-joined with ``sep`` and a space."""
    if not fixes:
        return _col(c)
    table = F.create_map(*[F.lit(x) for kv in sorted(fixes.items()) for x in kv])
    tokens = F.transform(F.split(_col(c), sep), lambda t: strip_ws(t))
    mapped = F.transform(tokens, lambda t: F.coalesce(F.try_element_at(table, t), t))
    return F.array_join(F.filter(mapped, lambda t: t != ""), f"{sep} ")


def search_tokens(c: ColumnOrName) -> Column:
    """The distinct words of a text in lower case; a word is a longest run of letters,
    combining marks and decimal digits of any script."""
    words = F.regexp_extract_all(_col(c), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))
    return F.array_distinct(F.transform(words, lambda w: F.lower(w)))


def to_brace_text(c: ColumnOrName) -> Column:
    """A list of texts as databases write it, such as ``{a,"b,c",NULL}``.

    Items that are empty, read like a missing one or hold a comma, brace, quote, backslash
    or white space stand in quotes, with a backslash before quotes and backslashes.
    """
    def item(x: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.regexp_replace(x, r'(["\\])', r"\\$1"), F.lit('"'))
        return (F.when(x.isNull(), F.lit("NULL"))
                .when((x == "") | (F.lower(x) == "null") | x.rlike(r'[,{}"\\ \t\n\x0B\f\r]'), quoted).otherwise(x))
    return F.concat(F.lit("{"), F.array_join(F.transform(_col(c), item), ","), F.lit("}"))


def from_brace_text(c: ColumnOrName) -> Column:
    """The list that :func:`to_brace_text` or a database wrote; NULL for text without braces."""
    text = _col(c)
    inner = F.substring(text, F.lit(2), F.length(text) - 2)
    items = F.regexp_extract_all(inner, F.lit(r'(?s)"(?:[^"\\]|\\.)*+"|[^,"]+'), F.lit(0))

    def value(x: Column) -> Column:
        plain = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), r"(?s)\\(.)", "$1")
        return F.when(x.startswith('"'), plain).when(F.lower(x) != "null", x)
    return F.when(text.rlike(r"(?s)^\{.*\}\z"), F.transform(items, value))


def last_matching_rule(c: ColumnOrName, rules: Sequence[tuple[str, str]]) -> Column:
    """The 1-based number of the last of the ordered (keyword, replacement) rules whose
    keyword occurs in the text as it stands; NULL if none does."""
    numbers = [F.when(F.contains(_col(c), F.lit(keyword)), F.lit(n)) for n, (keyword, _) in enumerate(rules, 1)]
    return F.coalesce(*reversed(numbers), F.lit(None).cast("int"))


def override_by_keyword(c: ColumnOrName, rules: Sequence[tuple[str, str]]) -> Column:
    """The replacement of the last matching rule, or the text unchanged if none matches."""
    if not rules:
        return _col(c)
    replacements = F.array(*[F.lit(text) for _, text in rules])
    rule = last_matching_rule(c, rules)
    return F.when(rule.isNull(), _col(c)).otherwise(F.try_element_at(replacements, rule))


def hash_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the columns' text joined with no separator."""
    return F.md5(F.concat(*[_col(c).cast("string") for c in cols]))

"""Convert texts to templates by replacing numbers, names and units with typed placeholders.

A name is a capitalised word, or any word that never appears in lowercase in the benchmark. This
needs no name list and also works on uncapitalised text. Consecutive name tokens form a single name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER, NAME, UNIT = 1, 2, 3

# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar and Khmer.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF"
_KANA_AND_IDEOGRAPHS = r"\u3040-\u9FFF"

# A token is a word, a number, one character of a script without spaces, or a percent or currency
# sign. Punctuation is skipped. Unicode classes are slow, so a-z and the space after a token are
# matched without them.
_LETTER = rf"[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}{_KANA_AND_IDEOGRAPHS}]]"
_TOKEN = (
    rf"([a-z]++{_LETTER}*+|{_LETTER}++|[0-9]++(?:[.,][0-9]++)*+|\p{{Nd}}++"
    rf"|[{_KANA_AND_IDEOGRAPHS}%\p{{Sc}}]|[{UNSPACED_SCRIPT_RANGES}&&\p{{L}}]\p{{M}}*+) ?"
)
_PUNCTUATION = r"[^\p{L}\p{N}\r\n]*+"
_CAPITALISED_PATTERN = r"r'^\p{Lu}.*\p{Ll}'"

# Numbers that are written as one word.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
# Singular units of measurement and currency; plurals are formed by appending "s".
_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    milligram gram kilogram ton tonne ounce pound lb milliliter millilitre liter litre cup pint
    quart gallon second sec minute min hour hr day week month year cent dollar euro rupee degree
""".split()
_UNITS_WITHOUT_PLURAL = """
    mm cm m km inch inches foot feet ft mg g kg oz ml mph kph yen usd eur gbp $ € £ ¥ % percent
    celsius fahrenheit
""".split()
# Common sentence-initial words, which are not treated as names even when capitalised.
_SENTENCE_STARTERS = """
    a after an and as at before but by calculate compute each every find for from given he her his
    how if in is it its let of on she since so solve suppose that the their then there these
    they this to we what when where which while who why with you
""".split()


def with_tokens(df: DataFrame, text: Column) -> DataFrame:
    """Add the ``tokens`` of ``text`` and their case-insensitive ``hashes``."""
    tokenized = df.withColumn("tokens", F.regexp_extract_all(text, F.lit(_TOKEN), 1))
    return tokenized.withColumn("hashes", _hash_tokens(F.col("tokens")))


def standalone_token_hashes(text: Column) -> Column:
    """Return the hash of each token that is the only token in its paragraph."""
    blank_line = r"\r?\n[ \t\r]*+\n"
    pattern = rf"(?:\A\s*+|{blank_line}){_PUNCTUATION}{_TOKEN}{_PUNCTUATION}(?={blank_line}|\s*+\z)"
    return _hash_tokens(F.regexp_extract_all(text, F.lit(pattern), 1))


def _hash_tokens(tokens: Column) -> Column:
    """Hash each uppercased token with CRC-32.

    Inside a lambda, CRC-32 is much faster than XXH64, and 32 bits are enough for one token.
    """
    return F.transform(tokens, lambda token: F.crc32(F.upper(token)))


def build_vocabulary(items: DataFrame, max_size: int) -> list[int]:
    """Return the hashes of the ``max_size`` most frequent uncapitalised ``tokens`` in ``items``."""
    tokens = items.selectExpr("inline(arrays_zip(tokens, hashes)) AS (token, hash)")
    counts = (
        tokens.where(f"NOT token RLIKE {_CAPITALISED_PATTERN}").groupBy("hash").count()
    )
    return (
        counts.orderBy(F.desc("count"), "hash")
        .limit(max_size)
        .toArrow()["hash"]
        .to_pylist()
    )


def classify_tokens(vocabulary: Sequence[int], capitals: bool = True) -> Column:
    """Return ``hashes`` with numbers, names and units replaced by ``NUMBER``, ``NAME`` or ``UNIT``.

    If ``capitals`` is false, tokens are classified as if the text were all in one case.
    """
    units = [*_UNITS, *(f"{unit}s" for unit in _UNITS), *_UNITS_WITHOUT_PLURAL]
    in_vocabulary = (
        f"hash IN ({', '.join(f'{hash_}L' for hash_ in vocabulary or [-1])})"
    )
    return F.expr(rf"""zip_with(tokens, hashes, (token, hash) -> CASE
            WHEN hash IN ({_word_hashes_sql(units)}) THEN {UNIT}
            WHEN hash IN ({_word_hashes_sql(_NUMBER_WORDS)}) OR token BETWEEN '0' AND ':' THEN {NUMBER}
            WHEN hash IN ({_word_hashes_sql(_SENTENCE_STARTERS)}) THEN hash
            WHEN NOT {in_vocabulary} THEN {NAME}
            WHEN token BETWEEN 'a' AND '{{' THEN hash
            WHEN {capitals} AND token RLIKE {_CAPITALISED_PATTERN} THEN {NAME}
            ELSE hash END)""")


def with_template(df: DataFrame) -> DataFrame:
    """Add ``template``, which is ``kinds`` with consecutive names collapsed into one entry.

    Also adds ``starts``: the index of each entry's first token, followed by the token count.
    """
    is_start = f"get(kinds, at) IS DISTINCT FROM {NAME} OR get(kinds, at - 1) IS DISTINCT FROM {NAME}"
    with_starts = df.withColumn(
        "starts", F.expr(f"filter(sequence(0, size(kinds)), at -> {is_start})")
    )
    entries = "transform(slice(starts, 1, size(starts) - 1), at -> kinds[at])"
    return with_starts.withColumn("template", F.expr(entries))


def fillers() -> Column:
    """Return the words of each name and unit in a window, normalized for case and plural "s".

    Expects the window's template ``codes``, its ``words`` and the entry offsets in ``cuts``.
    """
    slots = f"filter(sequence(0, size(codes) - 1), at -> codes[at] IN ({NAME}, {UNIT}))"
    words = "slice(words, cuts[at] - cuts[0] + 1, cuts[at + 1] - cuts[at])"
    stems = f"array_distinct(transform({words}, word -> rtrim('S', upper(word))))"
    return F.expr(f"transform({slots}, at -> {stems})")


def _word_hashes_sql(words: list[str]) -> str:
    return ", ".join(f"crc32('{word.upper()}')" for word in words)

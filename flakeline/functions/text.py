"""Header and text normalisation, as JVM-side column expressions.

Title case here follows the export's modelling rule rather than Spark's ``initcap``: a cased letter
is upper case when the character before it is not a cased letter, otherwise lower case. ``initcap``
only starts a word after a space, so ``PENDING_PAYMENT`` would become ``Pending_payment``. So a
marker and a space are put after every character that is not a cased letter, ``initcap`` then
starts a word exactly where the rule says, and the inserted pairs are removed again. All three
steps are built-in, code-generated expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text the export uses for a missing value; an exact match becomes null when the export is read.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Label a missing descriptive value gets after cleaning, so that it is an ordinary member.
MISSING_LABEL = "Nan"

# White space: every Unicode space plus the separators 0x1C-0x1F.
_SPACES = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
           "\u2028\u2029\u202f\u205f\u3000")

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_UNCASED = rf"([^{_CASED}])"
# A private-use character that marks the spaces inserted for ``initcap``.
_MARK = "\ue000"


def normalize_header(name: str) -> str:
    """Lower-case a header, turn each space into ``_`` and delete parentheses."""
    return name.lower().replace(" ", "_").replace("(", "").replace(")", "")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`; fail if two names collide."""
    names = [normalize_header(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {old!r} both normalise to {new!r}")
        seen[new] = old
    return df.toDF(*names)


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.btrim(col, F.lit(_SPACES))


def title_case(col: Column) -> Column:
    """Title-case text: a cased letter is upper after a non-cased character, else lower."""
    spaced = F.regexp_replace(col, F.lit(_UNCASED), F.lit("$1" + _MARK + " "))
    return F.regexp_replace(F.initcap(spaced), F.lit(_MARK + " "), F.lit(""))


def normalize_text(col: Column, missing_label: str | None = MISSING_LABEL) -> Column:
    """Strip and title-case a text column; a null becomes ``missing_label``."""
    value = col.cast("string")
    if missing_label is not None:
        value = F.coalesce(value, F.lit(missing_label))
    return title_case(strip_text(value))


def normalize_text_columns(df: DataFrame, columns: list[str],
                           missing_label: str | None = MISSING_LABEL) -> DataFrame:
    """Apply :func:`normalize_text` to each listed column that is present."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalize_text(F.col(c), missing_label) for c in present})


def null_missing_tokens(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Turn text exactly equal to a missing token into null, in every string column."""
    string_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({
        c: F.when(F.col(c).isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(c))
        for c in string_cols
    })

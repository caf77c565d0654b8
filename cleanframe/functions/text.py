"""Text standardisation: character filters, accent folding and title case."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .values import col

# The accented letters of Portuguese that names keep, and their base letters,
# pair by pair.
PT_ACCENTED = "ÁÉÍÓÚÂÊÔÃÕÀÜÇáéíóúâêôãõàüç"
PT_BASE = "AEIOUAEOAOAUCaeiouaeoaoauc"

# Characters a clean name or label may hold, before accents are folded.
NAME_CHARS = "A-Za-z" + PT_ACCENTED + "' "
LABEL_CHARS = NAME_CHARS + "0-9"

# Category spellings known to be wrong, after standardisation, and the right one.
CATEGORY_SYNONYMS = {"Eletranicos": "Eletronicos", "Eletronic": "Eletronicos"}


# Unicode blocks of Latin letters with diacritics: Latin-1 Supplement, Latin
# Extended-A and -B, and Latin Extended Additional.
LATIN_BLOCKS = [(0x00C0, 0x0250), (0x1E00, 0x1F00)]


def _latin_fold_table() -> tuple[str, str]:
    """Every accented Latin letter of LATIN_BLOCKS with its ASCII base letter.

    Built from the Unicode decompositions rather than written out, so that
    folding covers any Latin letter with a diacritic (ñ, ä, ő, ạ, ...).
    """
    src, dst = [], []
    for code in (c for lo, hi in LATIN_BLOCKS for c in range(lo, hi)):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


LATIN_ACCENTED, LATIN_BASE = _latin_fold_table()


def strip_pt_accents(c: str | Column) -> Column:
    return F.translate(col(c), PT_ACCENTED, PT_BASE)


def fold_latin(c: str | Column) -> Column:
    """Lower case with every accented Latin letter replaced by its base."""
    return F.lower(F.translate(col(c), LATIN_ACCENTED, LATIN_BASE))


def title_case(c: str | Column) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    A word starts after a space or an apostrophe ("d'avila" -> "D'Avila").
    Spark's initcap starts words after spaces only, so a space is slipped in
    behind each apostrophe and taken out again; the whole thing stays one
    code-generated expression.
    """
    spaced = F.replace(col(c), F.lit("'"), F.lit("' "))
    return F.replace(F.initcap(spaced), F.lit("' "), F.lit("'"))


def normalize_text(c: str | Column, keep_digits: bool = False) -> Column:
    """Standardise a name or label.

    In this order: delete every character outside the allowed set, collapse
    runs of spaces, trim, fold the Portuguese accents, title-case.  Filtering
    comes before folding, so letters outside the set vanish ('Muñoz' ->
    'Muoz') and a value can become ''.
    """
    allowed = LABEL_CHARS if keep_digits else NAME_CHARS
    x = F.regexp_replace(col(c), f"[^{allowed}]", "")
    x = F.regexp_replace(x, " {2,}", " ")
    x = F.trim(x)
    return title_case(strip_pt_accents(x))


def map_values(c: str | Column, mapping: dict[str, str]) -> Column:
    """Replace listed values; others pass through, NULL stays NULL."""
    c = col(c)
    out = c
    for wrong, right in mapping.items():
        out = F.when(c == F.lit(wrong), F.lit(right)).otherwise(out)
    return out


def is_spaced_words(c: str | Column, word_chars: str) -> Column:
    """Single-spaced words of ``word_chars`` (a regex class body).

    Decided with four simple scans instead of one repeated group, so a
    20,000-word value cannot exhaust the regex engine's stack.  NULL in,
    NULL out.
    """
    c = col(c)
    return ((c != F.lit("")) & ~c.rlike(f"[^{word_chars} ]") & ~c.startswith(" ")
            & ~c.endswith(" ") & ~c.contains("  "))

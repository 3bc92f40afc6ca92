"""Clean documents line by line, and reject those that lose too much.

A line fails if most of it is navigation (separators between short items), if it
is a boilerplate phrase, or if its words carry junk punctuation. What is left is
the cleaned text; a document whose failed lines hold too many of its words is
rejected, and so is one that is too short or repeats itself.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from crease.llm.arrays import map_texts

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MOST_LOST_SHARE = 0.3

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
SEPARATORS = {"|", "||", "/", "»", "›", "·", "•", ">", ">>", "::", "-", "–"}
# A word that ends in two or more of these, or three of any kind, was not written as prose.
JUNK_END = re.compile(r"[#*$%&|<>~^=+_]{2,}$|[!?]{2,}$")
# Phrases of page furniture in English, French, German and Spanish, in lower case.
BOILERPLATE = re.compile(
    r"all rights reserved|terms (?:of (?:use|service)|and conditions)|privacy policy|cookie (?:policy|settings)"
    r"|(?:uses?|accept) cookies|enable javascript|javascript is (?:disabled|required)|lorem ipsum"
    r"|click here to|sign up for our newsletter|log in to (?:comment|reply)|skip to (?:main )?content"
    r"|tous droits réservés|conditions (?:générales )?d['’]utilisation|politique de (?:confidentialité|cookies)"
    r"|(?:utilise|accepter) (?:des|les) cookies|cliquez ici pour|aller au contenu"
    r"|alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|cookie-(?:richtlinie|einstellungen)"
    r"|(?:verwendet|akzeptieren) cookies|cookies akzeptieren|klicken sie hier|zum inhalt springen"
    r"|todos los derechos reservados|(?:términos|condiciones) de uso|política de (?:privacidad|cookies)"
    r"|(?:utiliza|aceptar) cookies|haga clic aquí|saltar al contenido"
)
# Above this many words a line is prose that mentions such a phrase.
BOILERPLATE_WORDS = 40


def line_fails(line: str, words: list[str]) -> bool:
    """Whether a line is navigation, boilerplate or junk punctuation rather than prose."""
    if not words:
        return False
    n = len(words)
    if 4 * sum(w in SEPARATORS for w in words) >= n and n > 1:
        return True
    if 2 * sum(JUNK_END.search(w) is not None for w in words) > n:
        return True
    return n <= BOILERPLATE_WORDS and BOILERPLATE.search(line.lower()) is not None


def repeated_words(words: list[str], window: int = REPEAT_WINDOW) -> int:
    """Number of words that lie in a window of words found twice or more in the text."""
    if len(words) <= window:
        return 0
    names: dict[str, int] = {}
    codes = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    # Number the windows one word longer at a time, so that equal numbers mean equal windows.
    found = codes
    for i in range(1, window):
        pairs = found[: len(words) - i] * len(names) + codes[i:]
        found = np.unique(pairs, return_inverse=True)[1]
    starts = np.bincount(found)[found] > 1
    if not starts.any():
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(starts)
    change[at] += 1
    change[at + window] -= 1
    return int((np.cumsum(change[:-1]) > 0).sum())


def clean_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """Statistics, verdict and cleaned text of every document.

    Words are runs of anything but space, tab and line ends. Returns per row:
    the id, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words``, ``base_failed`` (under 10 words, or over 20 % of them
    repeated in windows of five), ``kept``, ``n_lost_words`` (in failed lines) and, unless ``with_text`` is false, ``clean_text``. A null text has no words.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [StructField(c, LongType()) for c in counts]
    fields += [StructField("base_failed", BooleanType()), StructField("kept", BooleanType()),
               StructField("n_lost_words", LongType())]
    if with_text:
        fields.append(StructField("clean_text", StringType()))

    def measure(text: str) -> tuple:
        words, seen, left, duplicates, lost = [], set(), [], 0, 0
        for line in text.split("\n"):
            own = WORD.findall(line)
            words += own
            if own:
                duplicates += line in seen
                seen.add(line)
            if line_fails(line, own):
                lost += len(own)
            else:
                left.append(line)
        n, repeated = len(words), repeated_words(words)
        failed = n < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * n
        kept = not failed and lost <= MOST_LOST_SHARE * n
        out = (n, sum(map(len, words)), sum(map(text.count, SYMBOLS)), duplicates, repeated, failed, kept, lost)
        return (*out, "\n".join(left)) if with_text else out

    def start():
        return lambda columns: (range(len(columns[0])), list(zip(*[measure(t or "") for t in columns[0]])))

    return map_texts(docs, [id_col, text_col], fields, start)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Line statistics and verdict of every document."""
    return clean_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"), with_text=False)

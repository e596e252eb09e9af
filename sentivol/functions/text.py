"""Text cleaning column builders.

Each builder maps a string column to a string column with built-in regular
expression functions, so the work stays in the JVM and inside whole-stage
code generation.  Java's ``\\w`` and ``\\s`` are ASCII-only, so the Unicode
classes are spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode word characters: letters, numbers and underscore.
WORD = r"\p{L}\p{N}_"
# Unicode white space: space separators, U+0009-U+000D, U+001C-U+001F and U+0085.
SPACE = r"\p{Z}\t-\r\x{1c}-\x{1f}\x{85}"

# Script and style elements and HTML comments, each with its content.
_HIDDEN_MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->"
# Any tag: '<' then a letter, '/', '!' or '?', through the next '>'.
_TAG = r"<[\p{L}/!?][^>]*>"
# Entities decoded after tags are removed; '&amp;' goes last so '&amp;lt;' stays '&lt;'.
ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", "\u00a0"),
    ("&middot;", "\u00b7"),
    ("&copy;", "\u00a9"),
    ("&amp;", "&"),
]
# Characters kept by the plain-character filter besides word characters and white space.
_KEPT_PUNCTUATION = r".,!?'\"\-"
# Emoji code points: pictographs, symbols and dingbats, arrows and marks with emoji
# presentation, flags, skin tones, keycap and variation selectors, joiners and tags.
_EMOJI_CLASS = (
    r"\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2300}-\x{23FF}\x{2B00}-\x{2BFF}"
    r"\x{2190}-\x{21FF}\x{2934}\x{2935}\x{3030}\x{303D}\x{3297}\x{3299}"
    r"\x{00A9}\x{00AE}\x{203C}\x{2049}\x{2122}\x{2139}\x{24C2}\x{25AA}-\x{25FE}"
    r"\x{FE0E}\x{FE0F}\x{200D}\x{20E3}\x{E0020}-\x{E007F}"
)
# A keycap sequence is a digit, '#' or '*' followed by an optional selector and U+20E3.
_KEYCAP = r"[0-9#*]\x{FE0F}?\x{20E3}"
# Trailing and leading characters stripped from lexicon tokens.
_TOKEN_EDGE = ".,!?'\"-"


def blank_to_empty(c: Column) -> Column:
    """Null text, or text without a non-white-space character, becomes ''."""
    return F.when(c.rlike(f"[^{SPACE}]"), c).otherwise(F.lit(""))


def strip_html(c: Column) -> Column:
    """Drop scripts, styles, comments and tags, then decode the common entities."""
    out = F.regexp_replace(c, _HIDDEN_MARKUP, "")
    out = F.regexp_replace(out, _TAG, "")
    for entity, char in ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    # Most texts have no markup, and finding that out is cheap.
    return F.when(F.contains(c, F.lit("<")) | F.contains(c, F.lit("&")), out).otherwise(c)


def strip_emoji(c: Column) -> Column:
    """Delete whole emoji sequences, keycaps included."""
    out = F.regexp_replace(c, _KEYCAP, "")
    return F.regexp_replace(out, f"[{_EMOJI_CLASS}]+", "")


def keep_plain_chars(c: Column) -> Column:
    """Delete every character except word characters, white space and . , ! ? ' \" -."""
    return F.regexp_replace(c, f"[^{WORD}{SPACE}{_KEPT_PUNCTUATION}]", "")


def squeeze_spaces(c: Column) -> Column:
    """Collapse white-space runs to one space and trim."""
    return F.trim(F.regexp_replace(c, f"[{SPACE}]+", " "))


def tighten_punctuation(c: Column) -> Column:
    """Delete the space before . , ! and ? in text with squeezed spaces; they stay squeezed."""
    for mark in ".,!?":
        c = F.replace(c, F.lit(f" {mark}"), F.lit(mark))
    return c


def strip_www(c: Column) -> Column:
    """Delete 'www', any character, word characters, any character, 'com' (dots unescaped)."""
    return F.regexp_replace(c, f"www.[{WORD}]+.com", "")


def clean_for_lexicon(c: Column, keep_emoji: bool = True) -> Column:
    """Cleaning for lexicon scoring: markup, symbols and web addresses go, case stays.

    Emoji are not removed as a step, but the plain-character filter deletes
    them anyway; ``keep_emoji=False`` removes whole emoji sequences first,
    which differs only for keycaps, whose digit would otherwise survive.
    """
    out = strip_html(blank_to_empty(c))
    if not keep_emoji:
        out = strip_emoji(out)
    return strip_www(tighten_punctuation(squeeze_spaces(keep_plain_chars(out))))


def clean_social(c: Column) -> Column:
    """Cleaning before topic-model normalisation: as for the lexicon, with emoji removed."""
    return clean_for_lexicon(c, keep_emoji=False)


def count_chars(c: Column) -> Column:
    """Unicode code points."""
    return F.length(c)


def count_words(c: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.regexp_count(c, F.lit(f"[^{SPACE}]+"))


def cased_tokens(c: Column, space: str = f"[{SPACE}]+") -> Column:
    """White-space tokens with edge punctuation stripped, empties dropped.

    Cleaned text has no white space but ``" "``, at which splitting is faster.
    """
    parts = F.split(c, space)
    stripped = F.transform(parts, lambda t: F.btrim(t, F.lit(_TOKEN_EDGE)))
    return F.filter(stripped, lambda t: t != F.lit(""))


def lexicon_tokens(c: Column) -> Column:
    """The lower-cased tokens of a text."""
    return cased_tokens(F.lower(c))


# Numbered list items: optional line break, digits, a period, white space and the rest
# of the line.  Unanchored, so 'rose in 2021. Then fell' loses '2021. Then fell'.
_NUMBERED_ITEM = rf"(?d)\n?\p{{Nd}}+\.[{SPACE}]+.*"
# The same, but only where nothing but white space stands before the digits on their line.
_NUMBERED_LINE = rf"(?dm)^[\p{{Z}}\t\x{{0b}}-\r\x{{1c}}-\x{{1f}}\x{{85}}]*+\p{{Nd}}+\.[{SPACE}]+.*"


def clean_article(c: Column, anchored: bool = False) -> Column:
    """Lower-case, delete numbered-list items, collapse white space.

    With ``anchored`` an item's number must stand first on its line, so prose after a year stays.
    """
    return squeeze_spaces(F.regexp_replace(F.lower(c), _NUMBERED_LINE if anchored else _NUMBERED_ITEM, ""))


def keep_last_words(c: Column, max_words: int = 400) -> Column:
    """Keep only the last ``max_words`` words; text within the budget is returned untouched.

    Words are runs of non-white-space characters; kept words are joined with
    single spaces.
    """
    words = F.split(F.trim(F.regexp_replace(c, f"[{SPACE}]+", " ")), " ")
    return F.when(F.size(words) > max_words,
                  F.array_join(F.slice(words, -max_words, max_words), " ")).otherwise(c)


def model_input_text(title: Column, body: Column, max_words: int = 400,
                     include_body: bool = True) -> Column:
    """``title + ' [SEP] ' + body`` with the body cleaned and trimmed to its last words."""
    tail = keep_last_words(clean_article(body), max_words) if include_body else F.lit("")
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" [SEP] "), tail)


# Treebank-style tokens: contraction suffixes stand alone ("can't" -> "ca", "n't"),
# words, and every other non-space character as its own token.
_TREEBANK_TOKEN = (
    rf"[{WORD}]+(?=n't)|n't|'(?:s|re|ve|ll|d|m)(?![{WORD}])|[{WORD}]+|[^{WORD}{SPACE}]"
)


def treebank_tokens(c: Column) -> Column:
    """Lower-case and split into Treebank-style tokens."""
    return F.regexp_extract_all(F.lower(F.coalesce(c, F.lit(""))),
                                F.lit(_TREEBANK_TOKEN), 0)

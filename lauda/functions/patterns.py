"""Character classes and regular expressions, in Java syntax.

Java's ``\\w``, ``\\s`` and ``\\b`` do not follow Unicode closely enough for Portuguese mojibake,
where ``ó`` appears as ``Ã³``, so the classes are defined explicitly here.
"""

# Java lookbehind steps by code point only if the pattern contains a character above U+FFFF.
# These two are added, solely for that effect, to classes that already match them.
_WIDE_LETTER = "\N{MATHEMATICAL BOLD CAPITAL A}"
_WIDE_DIGIT = "\N{MATHEMATICAL BOLD DIGIT ZERO}"

# Character classes, for use inside square brackets.
SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
WORD = rf"\p{{L}}\p{{N}}_{_WIDE_LETTER}"
# a to z and U+00E0 to U+00FC. Java tests listed characters with one lookup, ranges one by one.
CONTENT = r"abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõö÷øùúûü_\p{Nd}"
PORTUGUESE_LOWER = "a-zàáâãçèéêìíîòóôõùúû"
PORTUGUESE_UPPER = PORTUGUESE_LOWER.upper()
PUNCTUATION = r""".,;:!?()\-'"°%/"""

SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))
WORD_BOUNDARY = rf"(?:(?<=[{WORD}])(?![{WORD}])|(?<![{WORD}])(?=[{WORD}]))"

# Wrappers and encodings.
QUOTED_TEXT = r'(?s)\A"(?:(.*)")?\z'
LATIN1_TEXT = r"\A[\x00-\xff]*+\z"
ASCII_TEXT = r"\A[\x00-\x7f]*+\z"
PRINTABLE_LINE = r"\A[ -~\xa1-\xff]*+\z"
MOJIBAKE_PAIR = r"[\xc2\xc3][\x80-\xbf]"

# Removed by basic cleaning: URLs, email addresses and page markers such as "fls. 12".
URL = rf"(?iu)(?:https?://|www\.)[^{SPACE}]+"
# Equivalent to \b[\w.+-]+@[\w-]+\.[\w.]+\b. A match can only start at the first word boundary of
# its character run, after the punctuation in group 1, or at the end of the previous match. Trying
# every boundary would take quadratic time on a long run.
EMAIL = (
    rf"(?:(?<![{WORD}.+-])([.+-]*+)|\G(?<=[{WORD}]))"
    rf"[{WORD}.+-]++@[{WORD}-]++\.[{WORD}.]+{WORD_BOUNDARY}"
)
# Equivalent to case-insensitive \b(f\.?l\.?s?\.?|p\.?g\.?)\s*\d*\b. The first letter is matched
# before checking the leading word boundary, because that is the cheaper test.
PAGE_MARKER = (
    rf"[fpFP](?=[.lgLG])(?<![{WORD}].)(?iu:(?<=f)\.?l\.?s?|(?<=p)\.?g)\.?"
    rf"[{SPACE}]*\p{{Nd}}*{WORD_BOUNDARY}"
)

# Layout noise: words hyphenated across lines, national case numbers and dates.
MONTHS = "janeiro|fevereiro|março|abril|maio|junho|julho|agosto|setembro|outubro|novembro|dezembro"
LINE_BREAK_HYPHEN = rf"-(?<=[{WORD}&&\p{{L}}]-)\r?\n(?=\p{{L}})"
_FIRST_DIGIT = r"\d(?<!\d\d)"
CASE_NUMBER = _FIRST_DIGIT + r"(?:\d{6}-\d{2}\.\d{4}\.\d\.\d{2}\.\d{4}|\d{19})(?!\d)"
_DATE_SUFFIX = rf"([/.])\d\d?\1(?:\d{{4}}|\d\d)|(?iu: de (?:{MONTHS}) de )\d{{4}}"
DATE = rf"{_FIRST_DIGIT}\d?(?:{_DATE_SUFFIX})(?!\d)"

# Tokens.
TOKEN = rf"[^{SPACE}]+"
WORD_RUN = rf"[{WORD}]+"
WORD_OR_SEPARATOR = rf"[{WORD}]++|[^{WORD}]++"
LETTER = r"\p{L}"
ONLY_LETTERS = rf"\A{LETTER}++\z"
NUMBER = r"\A\p{Nd}+\z"
CONTENT_TOKEN = rf"(?<!\p{{Nd}})(?=\p{{Nd}}*+[{CONTENT}])[{CONTENT}]{{2,}}"
PROFILING_WORD = rf"(?<![{WORD}])[{PORTUGUESE_LOWER}]{{3,}}+(?![{WORD}])"
CITATION = rf"(?<![{CONTENT}{_WIDE_DIGIT}])(?:lei|artigo)_[0-9]++(?![{CONTENT}])"
UPPERCASE_TOKEN = (
    rf"(?![a-z])(?<![^{SPACE}])(?:[^{SPACE}\p{{Lu}}\p{{Ll}}]*+\p{{Lu}}){{2}}"
    rf"[^{SPACE}\p{{Ll}}]*+(?![^{SPACE}])"
)

# Patterns counted by the length and noise metrics.
SENTENCE_END = r"[.!?]+"
OCR_NOISE = rf"[^{CONTENT}{SPACE}]"
SPECIAL_CHARACTER = rf"[[^a-z]&&[^{WORD}{SPACE}{PUNCTUATION}]]"
DIGIT = r"\p{Nd}"
UPPERCASE_LETTER = rf"[{PORTUGUESE_UPPER}]"

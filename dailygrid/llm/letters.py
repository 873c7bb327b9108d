"""Words as runs of letters, in any script. Signs that only stand for numbers, like a half, are no letters."""

import regex

LETTERS = regex.compile(r"\p{L}+")

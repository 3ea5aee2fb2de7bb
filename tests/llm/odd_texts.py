"""Synthetic edge-case texts that every operator must handle."""

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "twice the same row",
    "twice the same row",
    "  leading and trailing  ",
    "line\nbreaks\r\n\r\nand\ttabs",
    "12345 !!! ...",
    "naïve Straße ÉCOLE İstanbul",
    "日本語のテキスト、空白なし。中文也是",
    "emoji 👩‍👩‍👧 and \U0001d518 beyond the plane",
    "\x00 control \x1c\x85 no break  wide　",
    "� replacement and ﻿ mark",
    "a very long text " * 20_000,
]

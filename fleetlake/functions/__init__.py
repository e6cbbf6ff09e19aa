"""Column expressions shared by checks, cleansing and reports.

All are built-in Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from fleetlake.functions.text import (
    blank, canonical, clean_text, parse_flag, rtrim_length, title_words, unclean,
)
from fleetlake.functions.numeric import month_start, ratio, round_half_up

__all__ = ["blank", "canonical", "clean_text", "parse_flag", "rtrim_length", "title_words",
           "unclean", "month_start", "ratio", "round_half_up"]

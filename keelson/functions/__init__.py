"""Column expressions shared by the operators; all run inside the JVM."""

from keelson.functions.text import (
    decode_text,
    encode_text,
    line_bytes,
    line_word_count,
    split_pattern_pieces,
    text_word_count,
    utf8_bytes,
    utf8_text,
    word_tokens,
)
from keelson.functions.time import event_time_from_millis, utc_iso_millis

__all__ = [
    "decode_text",
    "encode_text",
    "event_time_from_millis",
    "line_bytes",
    "line_word_count",
    "split_pattern_pieces",
    "text_word_count",
    "utc_iso_millis",
    "utf8_bytes",
    "utf8_text",
    "word_tokens",
]

"""Column helpers shared by the operators; all are native Spark expressions."""
from eventide.functions.params import event_day, param_int, param_string, session_key
from eventide.functions.text import clean_style, contains_ignore_case

__all__ = [
    "clean_style",
    "contains_ignore_case",
    "event_day",
    "param_int",
    "param_string",
    "session_key",
]

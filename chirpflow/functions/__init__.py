"""Column expressions shared by the operators: JSON leaf conversion and text layouts."""

from chirpflow.functions.cards import (basic_card, compact_card, extended_card,
                                       summary_text)
from chirpflow.functions.json_values import (integer_from_text, integer_from_variant,
                                             is_variant_object, is_variant_string,
                                             ms_to_timestamp)

__all__ = ["basic_card", "compact_card", "extended_card", "summary_text",
           "integer_from_text", "integer_from_variant", "is_variant_object",
           "is_variant_string", "ms_to_timestamp"]

"""Writers of text cards and run summaries, and a reader that splits card files back."""

from chirpflow.sinks.cards import (append_compact_cards, export_cards, export_per_user,
                                   read_cards, stage_table, write_run_summary)

__all__ = ["append_compact_cards", "export_cards", "export_per_user", "read_cards",
           "stage_table", "write_run_summary"]

"""Writers: JSON Lines landing, per-id keyed files and safe table publication."""

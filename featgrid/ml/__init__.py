"""Training and scoring of the repeater classifier."""

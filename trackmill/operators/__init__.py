"""Generic distributed DataFrame operators that do not depend on the track schema."""

"""Apply curators' updates, renames and deletes to the warehouse."""

"""Fleet-wide analytics jobs for readings, defects, equipment and staff."""

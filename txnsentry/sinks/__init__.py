"""Writers: fixed-width text reports and table outputs."""

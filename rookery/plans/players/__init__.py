"""Player rating histories, career statistics and relative strength."""

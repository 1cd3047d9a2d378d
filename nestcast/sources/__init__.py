"""Table readers with declared schemas, generated calendars and table writers."""

"""Writing tables and load receipts."""

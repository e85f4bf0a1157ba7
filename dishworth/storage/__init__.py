"""Storage for job outputs: tables, exports, individual files and scratch space."""

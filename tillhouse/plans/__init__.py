"""Logical plans shared by the jobs and reports. Nothing here reads paths directly or writes data."""

"""Enrollment history extracted from monthly subsidy workbooks."""

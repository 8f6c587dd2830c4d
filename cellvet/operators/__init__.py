"""Operators: DataFrame-to-DataFrame steps of audits, profiles and result histories."""

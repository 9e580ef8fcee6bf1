"""Lazy DataFrame operators; none of them triggers a job on fact rows."""

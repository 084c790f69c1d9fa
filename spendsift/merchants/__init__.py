"""Merchant entity resolution: match descriptions despite store numbers, typos and truncation."""

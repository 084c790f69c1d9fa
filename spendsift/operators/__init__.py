"""DataFrame operators that transform raw statement rows into labelled expenses, plus the
skew-resistant joins, row numbering and graph algorithms they rely on."""

"""Producer-side processing of raw frames, published messages and watchlists."""

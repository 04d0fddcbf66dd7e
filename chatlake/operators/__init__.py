"""DataFrame-to-DataFrame operators over the chat service's tables."""

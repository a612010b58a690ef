"""Link analysis across transactions: client-to-client and card-to-terminal networks."""

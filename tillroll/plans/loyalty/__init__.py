"""Restaurant loyalty queries and jobs over ``purchases``, ``menu`` and ``loyalty_members``."""

import sys

from recebiveis.cli import main

sys.exit(main())

from salesmart.cli import main

raise SystemExit(main())

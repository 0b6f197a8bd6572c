from scoutline.cli import main

main()
